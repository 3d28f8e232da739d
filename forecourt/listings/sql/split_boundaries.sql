-- uses: clean_listings
SELECT
    min(posting_date) FILTER (place >= floor(total * 0.70::DOUBLE)) AS calibration_start,
    min(posting_date) FILTER (place >= floor(total * 0.85::DOUBLE)) AS test_start
FROM (
    SELECT
        posting_date,
        row_number() OVER (ORDER BY posting_date) - 1 AS place,
        count(*) OVER () AS total
    FROM clean_listings
)
