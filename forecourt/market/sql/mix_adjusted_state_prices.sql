-- uses: described_listings
SELECT
    state,
    count(*) AS listing_count,
    median(price) AS median_price,
    median(expected) AS median_expected_price,
    median(price / expected) AS price_index
FROM (
    SELECT
        state,
        price,
        median(price) OVER (
            PARTITION BY manufacturer, type, vehicle_age_band, mileage_band
        ) AS expected
    FROM described_listings
)
WHERE state IS NOT NULL
GROUP BY state
HAVING count(*) >= 1000
