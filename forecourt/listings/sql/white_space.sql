-- The Unicode white space characters, as one text.
SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(1, 12289) AS codes(code)
WHERE regexp_full_match(chr(code::INTEGER), '[\t-\r\x{85}\p{Z}]')
