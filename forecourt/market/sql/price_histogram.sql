-- uses: clean_listings
WITH kept AS (
    SELECT price::DECIMAL(20, 8) AS price
    FROM clean_listings
    WHERE price <= (SELECT quantile_cont(price, 0.99) FROM clean_listings)
),
bins AS (
    SELECT
        unnest(range(1, 51)) AS bin,
        min(price) - CASE WHEN min(price) = max(price) THEN 0.5 ELSE 0 END AS low,
        coalesce(nullif(max(price) - min(price), 0), 1) AS span
    FROM kept
    HAVING count(*) > 0
)
SELECT
    bin::INTEGER AS bin,
    low::DOUBLE + (bin - 1) * span::DOUBLE / 50 AS lower_edge,
    low::DOUBLE + bin * span::DOUBLE / 50 AS upper_edge,
    (
        SELECT count(*)
        FROM kept
        WHERE (price - low) * 50 >= (bin - 1) * span
            AND ((price - low) * 50 < bin * span OR bin = 50)
    ) AS listing_count
FROM bins
