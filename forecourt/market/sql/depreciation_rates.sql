-- uses: described_listings
SELECT
    manufacturer,
    model,
    listing_count,
    exp(mean_y - per_year * mean_age - per_miles * mean_miles) AS new_price,
    exp(per_year) AS yearly_retention,
    exp(per_miles) AS mileage_retention
FROM (
    SELECT
        manufacturer,
        model,
        count(*) AS listing_count,
        avg(y) AS mean_y,
        avg(age) AS mean_age,
        avg(miles) AS mean_miles,
        CASE
            WHEN count(DISTINCT age) > 1 AND count(DISTINCT miles) > 1 AND corr(age, miles) ^ 2 <= 0.99
            THEN 1 - corr(age, miles) ^ 2
        END AS unshared,
        (regr_slope(y, age) - regr_slope(y, miles) * regr_slope(miles, age)) / unshared AS per_year,
        (regr_slope(y, miles) - regr_slope(y, age) * regr_slope(age, miles)) / unshared AS per_miles
    FROM (
        SELECT manufacturer, model, vehicle_age AS age, odometer / 10000 AS miles, ln(price) AS y
        FROM described_listings
        WHERE vehicle_age <= 20
    )
    GROUP BY manufacturer, model
    HAVING count(*) >= 20
)
