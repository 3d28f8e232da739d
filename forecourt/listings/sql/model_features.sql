-- uses: described_listings
SELECT
    id,
    price,
    vehicle_age,
    odometer,
    mileage_per_year,
    lat,
    long,
    (
        list_count([lat, long]) + len([
            entry FOR entry IN [
                condition, cylinders, fuel, title_status, transmission, drive, size, type,
                paint_color
            ] IF entry NOT IN ('', 'unknown')
        ])
    )::INTEGER AS listing_completeness,
    coalesce(nullif(manufacturer, ''), 'unknown') AS manufacturer,
    coalesce(nullif(model, ''), 'unknown') AS model,
    manufacturer || '__' || model AS manufacturer_model,
    coalesce(nullif(condition, ''), 'unknown') AS condition,
    coalesce(nullif(cylinders, ''), 'unknown') AS cylinders,
    coalesce(nullif(fuel, ''), 'unknown') AS fuel,
    coalesce(nullif(title_status, ''), 'unknown') AS title_status,
    coalesce(nullif(transmission, ''), 'unknown') AS transmission,
    coalesce(nullif(drive, ''), 'unknown') AS drive,
    coalesce(nullif(size, ''), 'unknown') AS size,
    coalesce(nullif(type, ''), 'unknown') AS type,
    coalesce(nullif(paint_color, ''), 'unknown') AS paint_color,
    coalesce(nullif(region, ''), 'unknown') AS region,
    coalesce(nullif(state, ''), 'unknown') AS state,
    lower(dayname(posting_date)) AS posting_day_of_week
FROM described_listings
