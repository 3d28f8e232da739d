-- uses: file_headers
SELECT
    file_id,
    names,
    record_number,
    regexp_extract_all(record || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^,]*),', 1) AS fields
FROM (
    SELECT file_id, names, unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM (
        SELECT
            file_id,
            names,
            regexp_replace(content || E'\r\n', '\A(?:\r?\n)*[^\n]*\n', '') AS body,
            '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS field,
            regexp_extract_all(body, '(?:' || field || ',)*(?:' || field || '\n|"(?:[^"]|"")*\z)') AS ended,
            [
                regexp_replace(line, '\r?\n\z', '') FOR line IN ended IF line NOT IN (E'\n', E'\r\n')
            ] AS records
        FROM listing_files JOIN file_headers USING (file_id)
    )
)
