-- uses: listing_periods
SELECT
    vin,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'calibration') AS calibration_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    arg_min(split, period) AS kept_split,
    count(*) FILTER (NOT is_kept) AS removed_rows
FROM listing_periods
WHERE vin IS NOT NULL
GROUP BY vin
HAVING count(DISTINCT split) > 1
