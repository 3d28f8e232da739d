-- uses: opportunity_analysis
SELECT
    manufacturer,
    count(*) AS listing_count,
    count(*) FILTER (opportunity_90 = 'potentially_underpriced') AS underpriced_count,
    count(*) FILTER (opportunity_90 = 'potentially_overpriced') AS overpriced_count,
    underpriced_count / listing_count AS underpriced_rate,
    rank() OVER (ORDER BY underpriced_count DESC) AS signal_rank
FROM opportunity_analysis
GROUP BY manufacturer
