-- uses: listing_periods
SELECT
    split,
    CASE split
        WHEN 'calibration' THEN (SELECT calibration_start FROM split_boundaries)
        WHEN 'test' THEN (SELECT test_start FROM split_boundaries)
    END AS boundary,
    count(id) AS period_rows,
    count(id) FILTER (NOT is_kept) AS removed_rows,
    count(id) FILTER (is_kept) AS kept_rows,
    min(posting_date) FILTER (is_kept) AS first_posting,
    max(posting_date) FILTER (is_kept) AS last_posting
FROM (VALUES ('train'), ('calibration'), ('test')) AS splits(split)
LEFT JOIN listing_periods USING (split)
GROUP BY split
