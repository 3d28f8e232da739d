-- uses: split_listings, repost_clusters
SELECT
    split,
    count(cluster_id) AS listing_count,
    count(DISTINCT cluster_id) AS cluster_count,
    count(*) FILTER (is_leaked) AS leaked_rows,
    count(DISTINCT cluster_id) FILTER (is_leaked) AS leaked_clusters,
    leaked_rows / nullif(listing_count, 0) AS leak_rate
FROM (VALUES ('train'), ('calibration'), ('test')) AS splits(split)
LEFT JOIN (
    SELECT split, cluster_id, period > min(period) OVER (PARTITION BY cluster_id) AS is_leaked
    FROM split_listings
    JOIN repost_clusters USING (id)
) USING (split)
GROUP BY split
