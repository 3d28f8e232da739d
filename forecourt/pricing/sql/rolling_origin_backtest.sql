-- uses: described_listings
WITH weekly AS (
    SELECT *, date_trunc('week', posting_date)::DATE AS week_start FROM described_listings
),
training AS (
    SELECT weeks.week_start, ad.manufacturer, ad.model, ad.vehicle_age_band, ad.vin, ad.price
    FROM (SELECT DISTINCT week_start FROM weekly) AS weeks
    JOIN weekly AS ad ON ad.week_start < weeks.week_start
),
priced AS (
    SELECT
        week_start,
        train_rows,
        price,
        global_median,
        coalesce(detailed, by_age, by_maker, global_median) AS segment_median
    FROM (FROM weekly ANTI JOIN training USING (week_start, vin))
    JOIN (
        SELECT week_start, count(*) AS train_rows, median(price) AS global_median
        FROM training GROUP BY ALL
    ) USING (week_start)
    LEFT JOIN (
        SELECT week_start, manufacturer, model, vehicle_age_band, median(price) AS detailed
        FROM training GROUP BY ALL HAVING count(*) >= 5
    ) USING (week_start, manufacturer, model, vehicle_age_band)
    LEFT JOIN (
        SELECT week_start, manufacturer, vehicle_age_band, median(price) AS by_age
        FROM training GROUP BY ALL HAVING count(*) >= 20
    ) USING (week_start, manufacturer, vehicle_age_band)
    LEFT JOIN (
        SELECT week_start, manufacturer, median(price) AS by_maker FROM training GROUP BY ALL
    ) USING (week_start, manufacturer)
)
SELECT
    week_start,
    model,
    train_rows,
    count(*) AS test_rows,
    avg(abs(price - prediction)) AS mae,
    sqrt(avg((price - prediction) ** 2)) AS rmse,
    median(abs(price - prediction)) AS median_absolute_error
FROM priced UNPIVOT (prediction FOR model IN (global_median, segment_median))
GROUP BY ALL
