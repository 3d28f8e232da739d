-- uses: sound_vins
SELECT
    image_url,
    count(DISTINCT id) AS ad_count,
    count(DISTINCT canonical) AS vin_count,
    count(DISTINCT nullif(lower(trim(state, (FROM white_space))), '')) AS state_count
FROM listings
LEFT JOIN sound_vins USING (vin)
WHERE image_url != ''
GROUP BY image_url
HAVING ad_count > 1 AND (vin_count > 1 OR state_count > 1)
