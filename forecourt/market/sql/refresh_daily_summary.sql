-- uses: daily_listing_summary, merge_listing_updates
SELECT
    posting_day,
    coalesce(earlier.listing_count, 0) AS previous_count,
    earlier.median_price AS previous_median_price,
    coalesce(later.listing_count, 0) AS listing_count,
    later.median_price,
    earlier.listing_count IS DISTINCT FROM later.listing_count
        OR earlier.median_price IS DISTINCT FROM later.median_price AS changed
FROM daily_listing_summary AS earlier
FULL JOIN (
    SELECT
        posting_date::DATE AS posting_day, count(*) AS listing_count, median(price) AS median_price
    FROM merge_listing_updates
    GROUP BY ALL
) AS later USING (posting_day)
