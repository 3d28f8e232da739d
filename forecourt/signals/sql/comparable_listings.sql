-- uses: split_listings
WITH ads AS (
    SELECT split, id, price, odometer, year, manufacturer, model
    FROM split_listings
    QUALIFY row_number() OVER (
        PARTITION BY split, id ORDER BY price, odometer, year, manufacturer, model
    ) = 1
)
SELECT
    ad.id,
    row_number() OVER (
        PARTITION BY ad.id ORDER BY abs(ad.odometer - other.odometer), other.id
    )::INTEGER AS position,
    ad.price,
    other.id AS comparable_id,
    other.price AS comparable_price,
    abs(ad.odometer - other.odometer) AS odometer_distance
FROM ads AS ad
JOIN ads AS other USING (manufacturer, model, year)
WHERE ad.split = 'test' AND other.split = 'train' AND other.id != ad.id
QUALIFY position <= 5
