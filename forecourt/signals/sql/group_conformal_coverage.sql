-- uses: price_bands, signal_half_width
WITH grouped AS (
    SELECT
        is_test,
        price,
        prediction,
        unnest(['predicted_band', 'manufacturer']) AS segment_type,
        unnest([label, manufacturer]) AS segment_value
    FROM (
        SELECT true AS is_test, * FROM scored_listings
        UNION ALL
        SELECT false, * FROM calibration_scores
    )
    JOIN price_bands ON prediction >= low AND prediction < high
    WHERE isfinite(price) AND isfinite(prediction)
),
widths AS (
    SELECT
        segment_type,
        segment_value,
        count(*) FILTER (NOT is_test) AS calibration_rows,
        list_sort(list(abs(price - prediction)) FILTER (NOT is_test))[
            least(calibration_rows, ((calibration_rows + 1) * 9 + 9) // 10 + 1)
        ] AS own,
        (FROM signal_half_width) AS shared
    FROM grouped
    GROUP BY segment_type, segment_value
)
SELECT
    ad.segment_type,
    ad.segment_value,
    calibration_rows,
    count(*) AS test_rows,
    quantile,
    avg((price BETWEEN greatest(500, prediction - quantile) AND prediction + quantile)::INTEGER)
        AS group_coverage,
    avg((price BETWEEN greatest(500, prediction - shared) AND prediction + shared)::INTEGER)
        AS global_coverage,
    avg(prediction + quantile - greatest(500, prediction - quantile)) AS average_interval_width
FROM grouped AS ad
JOIN (SELECT *, if(calibration_rows >= 100, own, shared) AS quantile FROM widths) AS segment
    ON segment.segment_type = ad.segment_type
    AND segment.segment_value IS NOT DISTINCT FROM ad.segment_value
WHERE is_test
GROUP BY ALL
