-- uses: split_listings
-- A row precedes the cut if all rows up to it, its equals included, do.
SELECT
    *,
    CASE
        WHEN count(*) OVER (ORDER BY posting_date, id) <= floor(count(*) OVER () * 0.8::DOUBLE)
        THEN 'proper_training'
        ELSE 'conformal'
    END AS subset
FROM split_listings
WHERE split = 'train'
