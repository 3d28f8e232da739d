-- uses: split_listings
SELECT
    CASE grouping(manufacturer, vehicle_age_band, model)
        WHEN 0 THEN 'detailed'
        WHEN 1 THEN 'manufacturer_age'
        WHEN 3 THEN 'manufacturer'
        ELSE 'global'
    END AS segment_level,
    manufacturer,
    model,
    vehicle_age_band,
    count(*) AS train_rows,
    median(price) AS median_price
FROM split_listings
WHERE split = 'train'
GROUP BY ROLLUP (manufacturer, vehicle_age_band, model)
HAVING train_rows
    >= CASE segment_level WHEN 'detailed' THEN 5 WHEN 'manufacturer_age' THEN 20 ELSE 1 END
