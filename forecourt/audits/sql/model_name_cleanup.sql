-- uses: clean_listings
SELECT
    manufacturer,
    model,
    listing_count,
    first_value(model) OVER (same_name ORDER BY listing_count DESC, model) AS model_clean,
    (sum(listing_count) OVER same_name)::BIGINT AS name_count
FROM (SELECT manufacturer, model, count(*) AS listing_count FROM clean_listings GROUP BY ALL)
WINDOW same_name AS (PARTITION BY manufacturer, regexp_replace(model, '[^\pL\p{Nd}]', '', 'g'))
