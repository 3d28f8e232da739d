-- uses: delivery_record_faults
SELECT
    file_id,
    count(DISTINCT record_number) AS record_count,
    count(DISTINCT record_number) FILTER (fault IS NULL) AS sound_records,
    count(DISTINCT record_number) FILTER (fault = 'short') AS short_records,
    count(DISTINCT record_number) FILTER (fault = 'overlong') AS overlong_records,
    count(DISTINCT record_number) FILTER (fault = 'misquoted') AS misquoted_records,
    count(DISTINCT record_number) FILTER (fault = 'unreadable') AS unreadable_records
FROM file_headers
LEFT JOIN delivered_records USING (file_id)
LEFT JOIN delivery_record_faults USING (file_id, record_number)
WHERE accepted
GROUP BY file_id
