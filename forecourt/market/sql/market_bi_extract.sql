-- uses: described_listings
SELECT
    id, posting_date, posting_day, price, year, vehicle_age, vehicle_age_band, manufacturer, model,
    condition, cylinders, fuel, odometer, mileage_per_year, mileage_band, title_status,
    transmission, drive, size, type, paint_color, region, state, lat, long, repeated_vin
FROM described_listings
