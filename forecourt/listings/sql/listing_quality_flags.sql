-- uses: flagged_ads
SELECT
    id,
    invalid_price,
    invalid_year,
    invalid_odometer,
    missing_manufacturer,
    missing_model,
    invalid_posting_date,
    count(vin) OVER (PARTITION BY vin) > 1 AS repeated_vin,
    fails_core_validation
FROM flagged_ads
WHERE update_id IS NULL
