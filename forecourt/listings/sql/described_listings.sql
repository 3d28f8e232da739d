-- uses: clean_listings
SELECT
    *,
    greatest(year(posting_date) - year, 0) AS vehicle_age,
    odometer / coalesce(nullif(vehicle_age, 0), 1) AS mileage_per_year,
    posting_date::DATE AS posting_day,
    CASE
        WHEN vehicle_age <= 3 THEN '0-3 years'
        WHEN vehicle_age <= 7 THEN '4-7 years'
        WHEN vehicle_age <= 12 THEN '8-12 years'
        WHEN vehicle_age <= 20 THEN '13-20 years'
        ELSE '21+ years'
    END AS vehicle_age_band,
    CASE
        WHEN odometer <= 25000 THEN '0-25k'
        WHEN odometer <= 50000 THEN '25k-50k'
        WHEN odometer <= 100000 THEN '50k-100k'
        WHEN odometer <= 150000 THEN '100k-150k'
        WHEN odometer <= 200000 THEN '150k-200k'
        ELSE '200k+'
    END AS mileage_band
FROM clean_listings
