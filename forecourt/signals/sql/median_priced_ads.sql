-- uses: train_subsets, stream_clean_updates
-- Conformal rows, test rows and updates, priced and labelled by the calibrated segment median.
WITH ads AS (
    SELECT subset AS role, id, price, manufacturer, model, year, posting_date FROM train_subsets
    UNION ALL BY NAME
    SELECT split AS role, id, price, manufacturer, model, year, posting_date
    FROM split_listings WHERE split = 'test'
    UNION ALL BY NAME
    SELECT 'update' AS role, update_id, id, price, manufacturer, model, year, posting_date
    FROM stream_clean_updates
),
priced AS (
    SELECT
        role,
        update_id,
        id,
        price,
        CASE
            WHEN count(known) OVER detailed >= 5 THEN median(known) OVER detailed
            WHEN count(known) OVER by_age >= 20 THEN median(known) OVER by_age
            ELSE coalesce(median(known) OVER (PARTITION BY manufacturer), median(known) OVER ())
        END AS prediction
    FROM (
        SELECT
            *,
            if(role = 'proper_training', price, NULL) AS known,
            len([edge FOR edge IN [3, 7, 12, 20] IF year(posting_date) - year > edge]) AS band
        FROM ads
    )
    WINDOW
        detailed AS (PARTITION BY manufacturer, model, band),
        by_age AS (PARTITION BY manufacturer, band)
),
calibrated AS (
    SELECT list_sort(list(abs(price - prediction)))[
        least(count(*), ((count(*) + 1) * 9 + 9) // 10 + 1)
    ]
    FROM priced
    WHERE role = 'conformal'
)
SELECT
    * EXCLUDE half_width,
    greatest(500, prediction - half_width) AS lower_90,
    prediction + half_width AS upper_90,
    CASE
        WHEN price < lower_90 THEN 'potentially_underpriced'
        WHEN price > upper_90 THEN 'potentially_overpriced'
        ELSE 'market_consistent'
    END AS opportunity_90,
    greatest(lower_90 - price, price - upper_90, 0) AS opportunity_gap_90
FROM (SELECT *, (FROM calibrated) AS half_width FROM priced)
