-- uses: baseline_opportunities
SELECT
    opportunity_90,
    count(price) AS listing_count,
    count(*) FILTER (is_removed) AS removed_count,
    count(*) FILTER (new_price < price) AS lowered_count,
    count(*) FILTER (new_price > price) AS raised_count,
    median(new_price - price) FILTER (new_price != price) AS median_price_change
FROM (
    VALUES ('potentially_underpriced'), ('market_consistent'), ('potentially_overpriced')
) AS labels(opportunity_90)
LEFT JOIN baseline_opportunities USING (opportunity_90)
LEFT JOIN (
    SELECT
        id,
        change_kind = 'remove' AS is_removed,
        if(is_removed OR invalid_price, NULL, price) AS new_price
    FROM flagged_ads
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY crawled_at DESC, update_id DESC) = 1
) USING (id)
GROUP BY opportunity_90
