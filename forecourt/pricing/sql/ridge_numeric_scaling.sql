-- uses: split_listings
SELECT
    feature,
    count(*) - count(value) AS missing_rows,
    any_value(fill) AS fill_value,
    avg(coalesce(value, fill)) AS mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, fill)) END AS scale
FROM (
    SELECT feature, value, median(value) OVER (PARTITION BY feature) AS fill
    FROM (FROM split_listings WHERE split = 'train') UNPIVOT INCLUDE NULLS (
        value FOR feature IN (year, vehicle_age, odometer, mileage_per_year, lat, long)
    )
)
GROUP BY feature
