-- uses: split_listings
SELECT *, sum(abs(test_share - train_share)) OVER (PARTITION BY feature) / 2 AS feature_shift
FROM (
    SELECT
        feature,
        coalesce(nullif(entry, ''), 'unknown') AS value,
        count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows,
        train_rows / sum(train_rows) OVER (PARTITION BY feature) AS train_share,
        test_rows / sum(test_rows) OVER (PARTITION BY feature) AS test_share
    FROM (
        SELECT
            *,
            manufacturer || '__' || model AS manufacturer_model,
            lower(dayname(posting_date)) AS posting_day_of_week
        FROM split_listings
        WHERE split != 'calibration'
    ) UNPIVOT INCLUDE NULLS (
        entry FOR feature IN (
            manufacturer, model, manufacturer_model, condition, cylinders, fuel, title_status,
            transmission, drive, size, type, paint_color, region, state, posting_day_of_week
        )
    )
    GROUP BY feature, value
)
