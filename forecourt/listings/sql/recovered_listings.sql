-- uses: refused_file_repairs
WITH cells AS (
    SELECT
        file_id,
        record_number,
        wanted,
        fields[list_position(file_records.names, stand_ins[1])] AS field,
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text,
        CASE
            WHEN wanted = 'id' THEN regexp_full_match(text, '[+-]?\d+(\.0*)?')
            WHEN wanted IN ('price', 'year', 'odometer', 'lat', 'long')
            THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
            WHEN wanted = 'posting_date'
            THEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)'
            ) AND text NOT LIKE '0000%'
            ELSE text != ''
        END AS fits
    FROM file_records JOIN column_stand_ins USING (file_id) JOIN refused_file_repairs USING (file_id)
    WHERE recovered
)
SELECT
    file_id,
    try_cast(ad['id'] AS BIGINT) AS id,
    ad['price']::DOUBLE AS price,
    ad['year']::DOUBLE AS year,
    ad['manufacturer'] AS manufacturer,
    ad['model'] AS model,
    ad['condition'] AS condition,
    ad['cylinders'] AS cylinders,
    ad['fuel'] AS fuel,
    ad['odometer']::DOUBLE AS odometer,
    ad['title_status'] AS title_status,
    ad['transmission'] AS transmission,
    ad['VIN'] AS vin,
    ad['drive'] AS drive,
    ad['size'] AS size,
    ad['type'] AS type,
    ad['paint_color'] AS paint_color,
    ad['region'] AS region,
    ad['state'] AS state,
    ad['lat']::DOUBLE AS lat,
    ad['long']::DOUBLE AS long,
    try_cast(ad['posting_date'] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS posting_date
FROM (
    SELECT file_id, map_from_entries(list((wanted, if(fits, text, NULL)))) AS ad
    FROM cells
    GROUP BY file_id, record_number
)
