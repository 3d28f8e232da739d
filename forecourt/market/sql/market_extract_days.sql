-- uses: market_extract_changes
SELECT
    posting_day,
    current_rows AS row_count,
    coalesce(price_sum, 0) AS price_sum,
    -- If the feed changes nothing, the last export is the first one, which wrote every day.
    differs OR NOT bool_or(differs) OVER () AS needs_reload
FROM (
    SELECT *, unchanged_rows < greatest(earlier_rows, current_rows) AS differs
    FROM market_extract_changes
)
LEFT JOIN (
    SELECT posting_date::DATE AS posting_day, sum(price) AS price_sum
    FROM merge_listing_updates
    GROUP BY ALL
) USING (posting_day)
