-- uses: tidy_ads
SELECT
    key_kind,
    coalesce(sum(copies), 0)::BIGINT AS keyed_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    keyed_rows - distinct_keys AS surplus_rows,
    surplus_rows / nullif(keyed_rows, 0) AS duplicate_rate,
    coalesce(max(copies), 0) AS largest_group
FROM (VALUES ('id'), ('url'), ('vin'), ('attributes')) AS kinds(key_kind)
LEFT JOIN (
    SELECT 'id' AS key_kind, count(*) AS copies FROM listings GROUP BY id
    UNION ALL
    SELECT 'url', count(*) FROM listings WHERE url IS NOT NULL GROUP BY url
    UNION ALL
    SELECT 'vin', count(*) FROM listings WHERE vin IS NOT NULL GROUP BY vin
    UNION ALL
    SELECT 'attributes', count(*)
    FROM tidy_ads
    WHERE update_id IS NULL
        AND NOT isnan(year) AND NOT isnan(odometer)
        AND manufacturer IS NOT NULL AND model IS NOT NULL
    GROUP BY year, odometer, manufacturer, model
) USING (key_kind)
GROUP BY key_kind
