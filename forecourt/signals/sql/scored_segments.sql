-- uses: scored_join_check, price_bands
SELECT
    *,
    CASE
        WHEN vehicle_age < 3 THEN '0-2 years'
        WHEN vehicle_age < 6 THEN '3-5 years'
        WHEN vehicle_age < 11 THEN '6-10 years'
        WHEN vehicle_age < 16 THEN '11-15 years'
        WHEN vehicle_age < 21 THEN '16-20 years'
        WHEN vehicle_age >= 21 THEN '21+ years'
    END AS vehicle_age_band,
    CASE
        WHEN NOT isfinite(odometer) THEN NULL
        WHEN odometer < 25000 THEN 'Under 25k'
        WHEN odometer < 50000 THEN '25k-50k'
        WHEN odometer < 100000 THEN '50k-100k'
        WHEN odometer < 150000 THEN '100k-150k'
        WHEN odometer < 200000 THEN '150k-200k'
        WHEN odometer >= 200000 THEN '200k+'
    END AS mileage_band
FROM (
    SELECT
        id,
        make_timestamp(epoch_us(posting_date)) AS posting_date,
        ad.* EXCLUDE id,
        CASE
            WHEN isfinite(year)
            THEN greatest(year(make_timestamp(epoch_us(posting_date))) - year, 0)
        END AS vehicle_age,
        label AS price_band
    FROM scored_listings AS ad
    JOIN posting_dates USING (id)
    JOIN price_bands ON price >= low AND price < high
    WHERE isfinite(price) AND isfinite(prediction) AND id NOT IN (SELECT id FROM scored_join_check)
)
