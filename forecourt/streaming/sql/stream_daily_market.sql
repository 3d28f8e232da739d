-- uses: stream_clean_updates
SELECT
    posting_date::DATE AS posting_day,
    state,
    count(*) AS listing_count,
    avg(price) AS mean_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM stream_clean_updates
WHERE change_kind = 'new'
GROUP BY ALL
