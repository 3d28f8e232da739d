-- uses: delivered_records
WITH cells AS (
    SELECT
        *,
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text,
        if(list_position(names, names[field_number]) = field_number, names[field_number], NULL) AS name
    FROM (
        SELECT
            file_id, record_number, names,
            unnest(fields) AS field, generate_subscripts(fields, 1)::INTEGER AS field_number
        FROM delivered_records
    )
)
SELECT file_id, record_number, field_number, 'unreadable' AS fault, name AS column_name, text
FROM cells
WHERE text != '' AND NOT CASE
    WHEN name = 'id'
    THEN regexp_full_match(text, '[+-]?\d+(\.0*)?') AND try_cast(text AS BIGINT) IS NOT NULL
    WHEN name IN ('price', 'year', 'odometer', 'lat', 'long')
    THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
    WHEN name = 'posting_date'
    THEN regexp_full_match(
        text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:?[0-5]\d)'
    ) AND text NOT LIKE '0000%' AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
END
UNION ALL
SELECT file_id, record_number, field_number, 'misquoted', NULL, field
FROM cells
WHERE field LIKE '"%' AND NOT regexp_full_match(field, '"([^"]|"")*"')
UNION ALL
SELECT file_id, record_number, field_number, 'overlong', NULL, field
FROM cells
WHERE field_number = len(names) + 1
UNION ALL
SELECT file_id, record_number, len(fields)::INTEGER + 1, 'short', NULL, NULL
FROM delivered_records
WHERE len(fields) < len(names)
