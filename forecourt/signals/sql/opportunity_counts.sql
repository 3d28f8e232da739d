-- uses: opportunity_analysis
SELECT opportunity_90, position, count(id) AS listing_count
FROM (
    VALUES ('potentially_underpriced', 1), ('market_consistent', 2), ('potentially_overpriced', 3)
) AS labels(opportunity_90, position)
LEFT JOIN opportunity_analysis USING (opportunity_90)
GROUP BY ALL
