-- uses: timed_ads
SELECT
    vin,
    count(DISTINCT id) FILTER (update_id IS NULL) AS known_ads,
    count(DISTINCT id) - known_ads AS new_ads,
    min(crawled_at) AS first_crawled_at,
    max(crawled_at) AS last_crawled_at
FROM timed_ads
WHERE vin IS NOT NULL AND (update_id IS NULL OR change_kind = 'new')
GROUP BY vin
HAVING new_ads >= 1 AND known_ads + new_ads >= 2
