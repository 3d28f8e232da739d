-- uses: split_listings
SELECT
    feature,
    later AS split,
    count(train_value) AS train_rows,
    count(later_value) AS split_rows,
    median(train_value) AS train_median,
    median(later_value) AS split_median,
    max(gap) AS largest_gap
FROM (
    SELECT
        *,
        abs(
            count(train_value) OVER (pair ORDER BY value) / count(train_value) OVER pair
            - count(later_value) OVER (pair ORDER BY value) / count(later_value) OVER pair
        ) AS gap
    FROM (
        SELECT
            *,
            if(split = 'train', value, NULL) AS train_value,
            if(split = later, value, NULL) AS later_value
        FROM (
            SELECT split, price, odometer, unnest(['calibration', 'test']) AS later
            FROM split_listings
        ) UNPIVOT (value FOR feature IN (price, odometer))
    )
    WINDOW pair AS (PARTITION BY feature, later)
)
GROUP BY feature, later
