-- uses: clean_listings
SELECT
    later.id,
    earlier.id AS previous_id,
    date_diff('second', earlier.posting_date, later.posting_date) AS seconds_since_previous,
    later.odometer - earlier.odometer AS odometer_change,
    later.price - earlier.price AS price_change
FROM (SELECT DISTINCT * FROM clean_listings) AS later
JOIN (SELECT DISTINCT * FROM clean_listings) AS earlier USING (
    year, manufacturer, model, condition, cylinders, fuel, title_status, transmission, drive, size,
    type, paint_color
)
WHERE earlier.id != later.id
    AND (earlier.posting_date, earlier.id) < (later.posting_date, later.id)
    AND later.odometer - earlier.odometer BETWEEN 0 AND 1000
    AND 10 * abs(later.price - earlier.price) <= earlier.price
QUALIFY row_number() OVER (
    PARTITION BY later.id
    ORDER BY
        earlier.posting_date DESC, earlier.id DESC,
        seconds_since_previous, odometer_change, price_change
) = 1
