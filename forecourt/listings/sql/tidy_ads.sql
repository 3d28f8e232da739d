-- uses: flagged_ads, white_space
SELECT
    update_id,
    change_kind,
    crawled_at,
    NOT fails_core_validation AS is_valid,
    id,
    price,
    year,
    lower(trim(manufacturer, spaces)) AS manufacturer,
    lower(trim(model, spaces)) AS model,
    coalesce(lower(trim(condition, spaces)), 'unknown') AS condition,
    coalesce(lower(trim(cylinders, spaces)), 'unknown') AS cylinders,
    coalesce(lower(trim(fuel, spaces)), 'unknown') AS fuel,
    odometer,
    coalesce(lower(trim(title_status, spaces)), 'unknown') AS title_status,
    coalesce(lower(trim(transmission, spaces)), 'unknown') AS transmission,
    vin,
    coalesce(lower(trim(drive, spaces)), 'unknown') AS drive,
    coalesce(lower(trim(size, spaces)), 'unknown') AS size,
    coalesce(lower(trim(type, spaces)), 'unknown') AS type,
    coalesce(lower(trim(paint_color, spaces)), 'unknown') AS paint_color,
    lower(trim(region, spaces)) AS region,
    lower(trim(state, spaces)) AS state,
    if(isnan(lat), NULL, lat) AS lat,
    if(isnan(long), NULL, long) AS long,
    posting_date
FROM (SELECT *, (FROM white_space) AS spaces FROM flagged_ads)
