-- uses: listing_quality_flags
SELECT
    flag,
    count(*) FILTER (is_set) AS flagged_rows,
    count(*) AS total_rows,
    100 * count(*) FILTER (is_set) / count(*) AS percent
FROM listing_quality_flags UNPIVOT (is_set FOR flag IN (COLUMNS(* EXCLUDE id)))
GROUP BY flag
