-- uses: clean_listings, merge_listing_updates
-- The extract shows every clean column but the VIN, and its other columns follow from those.
SELECT
    posting_day,
    sum(earlier)::BIGINT AS earlier_rows,
    sum(unchanged)::BIGINT AS unchanged_rows,
    sum(least(earlier, later) - unchanged)::BIGINT AS changed_rows,
    sum(greatest(earlier - later, 0))::BIGINT AS withdrawn_rows,
    sum(greatest(later - earlier, 0))::BIGINT AS added_rows,
    sum(later)::BIGINT AS current_rows
FROM (
    SELECT
        id,
        posting_date::DATE AS posting_day,
        sum(old_copies) AS earlier,
        sum(new_copies) AS later,
        sum(least(old_copies, new_copies)) AS unchanged
    FROM (
        SELECT
            * EXCLUDE (vin, is_new),
            count(*) FILTER (NOT is_new) AS old_copies,
            count(*) FILTER (is_new) AS new_copies
        FROM (
            SELECT *, false AS is_new FROM clean_listings
            UNION ALL BY NAME
            SELECT *, true AS is_new FROM merge_listing_updates
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
GROUP BY posting_day
