-- uses: described_listings
SELECT metric, value
FROM (
    SELECT
        count(*)::DOUBLE AS listing_count,
        median(price) AS median_asking_price,
        avg(price) AS mean_asking_price,
        median(odometer) AS median_odometer,
        median(year) AS median_vehicle_year,
        median(vehicle_age) AS median_vehicle_age,
        count(DISTINCT manufacturer)::DOUBLE AS manufacturer_count,
        count(DISTINCT model)::DOUBLE AS model_count,
        count(DISTINCT state)::DOUBLE AS state_count
    FROM described_listings
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
