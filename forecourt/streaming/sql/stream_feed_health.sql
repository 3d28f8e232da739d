-- uses: flagged_ads
SELECT
    date_trunc('hour', crawled_at) AS crawl_hour,
    count(*) AS update_count,
    count(*) FILTER (change_kind = 'remove') AS removal_count,
    count(*) FILTER (change_kind != 'remove' AND fails_core_validation) AS invalid_count,
    count(*) FILTER (change_kind != 'remove' AND vin IS NULL) AS null_vin_count,
    count(*) FILTER (delay > 3600) AS late_count,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, floor((epoch_us(received_at) - epoch_us(crawled_at)) / 1000000)::BIGINT AS delay
    FROM flagged_ads
    WHERE update_id IS NOT NULL
)
GROUP BY ALL
