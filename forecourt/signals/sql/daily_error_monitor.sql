-- uses: opportunity_analysis
SELECT
    posting_date::DATE AS posting_day,
    count(*) AS listing_count,
    avg(absolute_error) AS mae,
    sqrt(avg(absolute_error ** 2)) AS rmse,
    median(absolute_error) AS median_absolute_error,
    avg(covered_90::INTEGER) AS empirical_coverage,
    avg(width_90) AS average_interval_width,
    avg((relative_opportunity_gap_90 >= 0.5)::INTEGER) AS strong_signal_rate
FROM opportunity_analysis
GROUP BY ALL
