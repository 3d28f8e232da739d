-- uses: clean_listings
SELECT
    id,
    CASE WHEN is_usable AND state IS NOT NULL AND region IS NOT NULL THEN
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(centre_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(centre_lat))
                * sin(radians(centre_long - long) / 2) ** 2
        )))
    END AS distance_km,
    is_usable AND coalesce(distance_km <= 300, true) AS location_valid
FROM (
    SELECT
        *,
        median(if(is_usable, lat, NULL)) OVER market AS centre_lat,
        median(if(is_usable, long, NULL)) OVER market AS centre_long
    FROM (
        SELECT
            *,
            coalesce(abs(lat) <= 90 AND abs(long) <= 180 AND NOT (lat = 0 AND long = 0), false)
                AS is_usable
        FROM clean_listings
    )
    WINDOW market AS (PARTITION BY state, region)
)
