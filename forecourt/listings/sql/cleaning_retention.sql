-- uses: clean_listings
SELECT
    raw_rows,
    raw_rows - clean_rows AS removed_rows,
    clean_rows,
    100 * clean_rows / nullif(raw_rows, 0) AS retained_percent
FROM (
    SELECT
        (SELECT count(*) FROM listings) AS raw_rows,
        (SELECT count(*) FROM clean_listings) AS clean_rows
)
