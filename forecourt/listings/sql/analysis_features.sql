-- uses: described_listings
SELECT id, vehicle_age, mileage_per_year, posting_day, vehicle_age_band, mileage_band
FROM described_listings
