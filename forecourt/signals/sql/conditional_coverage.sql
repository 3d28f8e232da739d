-- uses: opportunity_analysis
SELECT
    segment_type,
    segment_value,
    count(*) AS listing_count,
    count(*) FILTER (covered_90) / count(*) AS empirical_coverage,
    avg(width_90) AS average_interval_width,
    median(width_90) AS median_interval_width,
    avg(absolute_error) AS mae,
    median(absolute_error) AS median_absolute_error,
    count(*) FILTER (opportunity_90 = 'potentially_underpriced') AS potentially_underpriced_count,
    count(*) FILTER (opportunity_90 = 'potentially_overpriced') AS potentially_overpriced_count,
    0.9::DOUBLE AS nominal_coverage,
    empirical_coverage - 0.9 AS coverage_gap,
    potentially_underpriced_count / listing_count AS underpriced_rate,
    potentially_overpriced_count / listing_count AS overpriced_rate
FROM opportunity_analysis UNPIVOT INCLUDE NULLS (
    segment_value FOR segment_type IN (
        price_band, vehicle_age_band, mileage_band, manufacturer, type, state
    )
)
GROUP BY segment_type, segment_value
HAVING count(*) >= 100
