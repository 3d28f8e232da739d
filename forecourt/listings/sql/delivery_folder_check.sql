-- uses: file_headers
SELECT
    min(file_id) AS first_file_id,
    count(*) AS file_count,
    coalesce(array_to_string(names, ', '), '') AS header,
    column_count,
    missing_columns,
    coalesce(
        array_to_string(
            list_sort(list_distinct([name FOR name IN names IF NOT list_contains(required, name)])),
            ', '
        ),
        ''
    ) AS ignored_columns,
    accepted
FROM file_headers
GROUP BY names, required, column_count, missing_columns, accepted
