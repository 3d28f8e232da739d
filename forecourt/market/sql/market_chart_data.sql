-- uses: manufacturer_summary, state_summary, vehicle_type_summary, vehicle_age_summary, mileage_summary, price_histogram, daily_listing_summary
SELECT
    chart,
    row_number() OVER (PARTITION BY chart ORDER BY sort_key, label)::INTEGER AS position,
    label,
    value::DOUBLE AS value
FROM (
    (
        SELECT 'top_manufacturers', manufacturer, listing_count, listing_count
        FROM manufacturer_summary
        ORDER BY listing_count DESC, manufacturer
        LIMIT 15
    )
    UNION ALL
    (
        SELECT 'highest_price_states', state, median_price, median_price
        FROM state_summary
        ORDER BY median_price DESC, state
        LIMIT 15
    )
    UNION ALL
    SELECT 'price_by_vehicle_type', type, median_price, median_price
    FROM vehicle_type_summary
    WHERE listing_count >= 1000
    UNION ALL
    SELECT
        'price_by_vehicle_age', vehicle_age_band, median_price,
        regexp_extract(vehicle_age_band, '\d+')::INTEGER
    FROM vehicle_age_summary
    UNION ALL
    SELECT
        'price_by_mileage', mileage_band, median_price, regexp_extract(mileage_band, '\d+')::INTEGER
    FROM mileage_summary
    UNION ALL
    SELECT 'price_distribution', bin::VARCHAR, listing_count, bin
    FROM price_histogram
    UNION ALL
    SELECT 'daily_listing_volume', posting_day::VARCHAR, listing_count, epoch(posting_day)
    FROM daily_listing_summary
) AS points(chart, label, value, sort_key)
