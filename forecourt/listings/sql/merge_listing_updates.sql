-- uses: tidy_ads
SELECT * EXCLUDE (update_id, change_kind, crawled_at, is_valid)
FROM (
    SELECT *, count(vin) OVER (PARTITION BY vin) > 1 AS repeated_vin
    FROM (
        SELECT *
        FROM tidy_ads
        QUALIFY rank() OVER (
            PARTITION BY id ORDER BY crawled_at DESC NULLS LAST, update_id DESC
        ) = 1
    )
    WHERE change_kind IS DISTINCT FROM 'remove'
)
WHERE is_valid
