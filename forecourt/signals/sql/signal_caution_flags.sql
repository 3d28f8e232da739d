-- uses: baseline_opportunities
SELECT id, price, opportunity_gap_90, financing_wording, damage_wording
FROM baseline_opportunities
JOIN (
    SELECT
        id,
        bool_or(regexp_matches(wording, 'down payment|monthly payment|call for actual price'))
            AS financing_wording,
        bool_or(regexp_matches(wording, 'needs transmission|parts only|does not run|salvage title'))
            AS damage_wording
    FROM (
        SELECT
            id,
            regexp_replace(lower(coalesce(description, '')), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')
                AS wording
        FROM listings
    )
    GROUP BY id
) USING (id)
WHERE opportunity_90 = 'potentially_underpriced'
