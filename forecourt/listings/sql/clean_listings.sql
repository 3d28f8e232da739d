-- uses: tidy_ads
SELECT * EXCLUDE (update_id, change_kind, crawled_at, is_valid)
FROM (
    SELECT *, count(vin) OVER (PARTITION BY vin) > 1 AS repeated_vin
    FROM tidy_ads
    WHERE update_id IS NULL
)
WHERE is_valid
