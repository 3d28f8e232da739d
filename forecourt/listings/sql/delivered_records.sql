-- uses: file_records
SELECT * FROM file_records WHERE file_id IN (SELECT file_id FROM file_headers WHERE accepted)
