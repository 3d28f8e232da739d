-- uses: conditional_coverage
SELECT
    row_number() OVER (
        ORDER BY
            empirical_coverage,
            list_position(
                ['price_band', 'vehicle_age_band', 'mileage_band', 'manufacturer', 'type', 'state'],
                segment_type
            ),
            listing_count DESC,
            segment_value NULLS LAST
    )::INTEGER AS position,
    segment_type, segment_value, listing_count, empirical_coverage, mae
FROM conditional_coverage
WHERE listing_count >= 200
QUALIFY position <= 10
