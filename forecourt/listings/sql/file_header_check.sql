-- uses: file_headers
SELECT file_id, file_name, column_count, missing_columns, accepted FROM file_headers
