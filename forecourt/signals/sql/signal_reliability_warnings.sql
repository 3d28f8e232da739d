-- uses: conditional_coverage
SELECT
    id,
    opportunity_90,
    opportunity_gap_90,
    empirical_coverage AS segment_coverage,
    segment_type,
    segment_value,
    listing_count AS segment_rows,
    coalesce(empirical_coverage < 0.8, false) AS is_doubtful
FROM (FROM opportunity_analysis WHERE NOT covered_90) UNPIVOT INCLUDE NULLS (
    own_value FOR own_type IN (
        price_band, vehicle_age_band, mileage_band, manufacturer, type, state
    )
)
LEFT JOIN conditional_coverage
    ON segment_type = own_type AND segment_value IS NOT DISTINCT FROM own_value
QUALIFY row_number() OVER (PARTITION BY id ORDER BY empirical_coverage NULLS LAST, segment_type) = 1
