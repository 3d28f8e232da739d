SELECT
    id,
    if(isnan(price), NULL, price) AS price,
    len(amounts)::INTEGER AS amount_count,
    coalesce(price >= 0 AND list_contains(amounts, ltrim(printf('%.0f', abs(floor(price))), '0')), false)
        AS leaks_price
FROM (
    SELECT
        id,
        price,
        [
            ltrim(replace(amount, ',', ''), '0')
            FOR amount IN regexp_extract_all(description, '\$([0-9][0-9,]*)', 1)
        ] AS amounts
    FROM listings
)
WHERE len(amounts) > 0
