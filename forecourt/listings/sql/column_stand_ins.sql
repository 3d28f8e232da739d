-- uses: file_headers
SELECT
    file_id,
    names,
    wanted,
    CASE wanted
        WHEN 'manufacturer' THEN 'make' WHEN 'odometer' THEN 'mileage'
        WHEN 'lat' THEN 'latitude' WHEN 'long' THEN 'longitude'
    END AS other_name,
    if(
        list_contains(names, wanted),
        [wanted],
        [
            name FOR name IN names
            IF lower(regexp_replace(name, '[\x09-\x0D\x20\xA0_.-]', '', 'g'))
                IN (lower(replace(wanted, '_', '')), other_name)
        ]
    ) AS stand_ins,
    wanted IN (
        'condition', 'cylinders', 'fuel', 'title_status', 'transmission', 'drive', 'size', 'type',
        'paint_color', 'lat', 'long'
    ) AS is_optional,
    CASE len(stand_ins)
        WHEN 0 THEN if(is_optional, 'empty', 'missing')
        WHEN 1 THEN if(stand_ins[1] = wanted, 'present', 'renamed')
        ELSE 'ambiguous'
    END AS finding
FROM (SELECT file_id, names, unnest(required) AS wanted FROM file_headers WHERE NOT accepted)
