-- uses: described_listings
SELECT *
FROM (
    SELECT
        id,
        odometer,
        vehicle_age,
        typical_odometer,
        CASE
            WHEN digits IN ('12345', '123456')
                OR (length(digits) >= 4 AND replace(digits, digits[1], '') = '') THEN 'placeholder'
            WHEN vehicle_age >= 3 AND odometer < typical_odometer / 50 THEN 'too_low'
            WHEN odometer > 5 * typical_odometer + 50000 THEN 'too_high'
        END AS anomaly
    FROM (
        SELECT
            *,
            floor(odometer)::BIGINT::VARCHAR AS digits,
            median(odometer) OVER (PARTITION BY vehicle_age) AS typical_odometer
        FROM described_listings
    )
)
WHERE anomaly IS NOT NULL
