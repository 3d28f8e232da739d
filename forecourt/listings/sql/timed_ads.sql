-- Crawled ads (null update_id) and distinct updates in one table, with UTC clock times.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(
            posting_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)'
        ) AND posting_date NOT LIKE '0000%'
        THEN make_timestamp(epoch_us(try_cast(posting_date AS TIMESTAMPTZ)))
    END AS posting_date,
    make_timestamp(epoch_us(crawled_at)) AS crawled_at,
    make_timestamp(epoch_us(received_at)) AS received_at
)
FROM (SELECT * FROM listings UNION ALL BY NAME SELECT DISTINCT * FROM listing_updates)
