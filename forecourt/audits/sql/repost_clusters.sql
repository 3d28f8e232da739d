-- uses: sound_vins
WITH RECURSIVE stars AS (
    SELECT id, min(id) OVER (PARTITION BY canonical) AS hub
    FROM listings JOIN sound_vins USING (vin)
    UNION
    SELECT id, min(id) OVER (PARTITION BY image_url) FROM listings WHERE image_url != ''
),
links AS (
    SELECT id, hub AS other FROM stars UNION SELECT hub, id FROM stars
),
reached(id, origin) AS (
    SELECT DISTINCT id, id FROM listings
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached
GROUP BY id
