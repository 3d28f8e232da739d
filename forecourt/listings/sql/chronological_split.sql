-- uses: split_listings
SELECT
    split, id, price, year, manufacturer, model, condition, cylinders, fuel, odometer,
    title_status, transmission, vin, drive, size, type, paint_color, region, state, lat, long,
    posting_date, repeated_vin
FROM split_listings
