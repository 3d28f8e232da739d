-- uses: split_listings
SELECT
    feature,
    coalesce(entry, 'unknown') AS value,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    CASE WHEN train_rows >= 20 THEN 'own' WHEN train_rows > 0 THEN 'infrequent' ELSE 'unseen' END
        AS encoding
FROM (FROM split_listings WHERE split != 'calibration') UNPIVOT INCLUDE NULLS (
    entry FOR feature IN (
        manufacturer, model, condition, cylinders, fuel, title_status, transmission, drive, size,
        type, paint_color, region, state
    )
)
GROUP BY feature, value
