-- uses: split_listings
SELECT
    id,
    split,
    count(train_price) OVER by_manufacturer AS manufacturer_rows,
    avg(train_price) OVER by_manufacturer AS manufacturer_mean,
    count(train_price) OVER by_model AS model_rows,
    avg(train_price) OVER by_model AS model_mean,
    count(train_price) OVER by_region AS region_rows,
    avg(train_price) OVER by_region AS region_mean
FROM (
    SELECT
        id,
        split,
        epoch_us(posting_date) AS posted,
        CASE WHEN split = 'train' THEN price END AS train_price,
        coalesce(nullif(manufacturer, ''), 'unknown') AS manufacturer,
        coalesce(nullif(model, ''), 'unknown') AS model,
        coalesce(nullif(region, ''), 'unknown') AS region
    FROM split_listings
)
WINDOW
    by_manufacturer AS (
        PARTITION BY manufacturer
        ORDER BY posted RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    by_model AS (
        PARTITION BY manufacturer, model
        ORDER BY posted RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    by_region AS (
        PARTITION BY region
        ORDER BY posted RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
