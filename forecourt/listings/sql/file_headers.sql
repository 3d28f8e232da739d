SELECT
    file_id,
    file_name,
    coalesce(
        string_split(
            replace([line FOR line IN regexp_split_to_array(content, '\r?\n') IF line != ''][1], '"', ''),
            ','
        ),
        []
    ) AS names,
    [
        'id', 'price', 'year', 'manufacturer', 'model', 'condition', 'cylinders', 'fuel',
        'odometer', 'title_status', 'transmission', 'VIN', 'drive', 'size', 'type',
        'paint_color', 'region', 'state', 'lat', 'long', 'posting_date'
    ] AS required,
    len(names)::INTEGER AS column_count,
    coalesce(
        array_to_string(list_sort([name FOR name IN required IF NOT list_contains(names, name)]), ', '),
        ''
    ) AS missing_columns,
    missing_columns = '' AS accepted
FROM listing_files
