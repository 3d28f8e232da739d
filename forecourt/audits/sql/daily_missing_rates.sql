-- uses: timed_ads
SELECT
    posting_day,
    column_name,
    count(*) AS row_count,
    count(*) - count(entry) AS null_rows,
    count(*) FILTER (regexp_full_match(entry, '[\t-\r\x{85}\p{Z}]*')) AS blank_rows,
    (null_rows + blank_rows) / row_count AS missing_rate
FROM (
    SELECT
        posting_date::DATE AS posting_day,
        url, region, region_url, manufacturer, model, condition, cylinders, fuel, title_status,
        transmission, vin, drive, size, type, paint_color, image_url, description, county, state,
        if(isnan(price), NULL, price)::VARCHAR AS price,
        if(isnan(year), NULL, year)::VARCHAR AS year,
        if(isnan(odometer), NULL, odometer)::VARCHAR AS odometer,
        if(isnan(lat), NULL, lat)::VARCHAR AS lat,
        if(isnan(long), NULL, long)::VARCHAR AS long
    FROM timed_ads
    WHERE update_id IS NULL
) UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(* EXCLUDE posting_day)))
GROUP BY posting_day, column_name
