-- uses: clean_listings, sound_vins
SELECT
    vin,
    id,
    row_number() OVER history AS post_number,
    posting_date,
    price,
    lag(id) OVER history AS previous_id,
    (epoch(posting_date) - epoch(lag(posting_date) OVER history))::BIGINT AS seconds_since_previous,
    price - lag(price) OVER history AS price_change
FROM (
    SELECT canonical AS vin, id, min(posting_date) AS posting_date, min(price) AS price
    FROM clean_listings
    JOIN sound_vins USING (vin)
    GROUP BY canonical, id
)
WINDOW history AS (PARTITION BY vin ORDER BY posting_date, id)
QUALIFY count(*) OVER (PARTITION BY vin) > 1
