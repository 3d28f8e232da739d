-- uses: median_baselines
SELECT
    segment_level,
    count(id) AS listing_count,
    count(id) / greatest((SELECT count(*) FROM median_baselines), 1) AS share,
    avg(abs(price - segment_prediction)) AS mae,
    sqrt(avg((price - segment_prediction) ** 2)) AS rmse,
    median(abs(price - segment_prediction)) AS median_absolute_error
FROM (
    VALUES ('detailed'), ('manufacturer_age'), ('manufacturer'), ('global')
) AS levels(segment_level)
LEFT JOIN median_baselines USING (segment_level)
GROUP BY segment_level
