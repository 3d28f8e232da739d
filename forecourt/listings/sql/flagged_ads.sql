-- uses: timed_ads
SELECT
    *,
    invalid_price OR invalid_year OR invalid_odometer OR missing_manufacturer OR missing_model
        OR invalid_posting_date AS fails_core_validation
FROM (
    SELECT
        *,
        coalesce(price NOT BETWEEN 500 AND 250000, true) AS invalid_price,
        coalesce(year NOT BETWEEN 1900 AND 2022, true) AS invalid_year,
        coalesce(odometer NOT BETWEEN 0 AND 500000, true) AS invalid_odometer,
        manufacturer IS NULL AS missing_manufacturer,
        model IS NULL AS missing_model,
        posting_date IS NULL AS invalid_posting_date
    FROM timed_ads
)
