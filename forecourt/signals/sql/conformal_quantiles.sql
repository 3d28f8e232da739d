-- uses: ranked_residuals
SELECT
    level_percent,
    calibration_rows,
    (SELECT count(*) FROM calibration_scores) - calibration_rows AS skipped_rows,
    place AS residual_rank,
    residual AS quantile
FROM (
    SELECT unnest([80, 90, 95]) AS level_percent, count(*) AS calibration_rows FROM ranked_residuals
)
JOIN ranked_residuals
    ON place = least(calibration_rows, ((calibration_rows + 1) * level_percent + 99) // 100 + 1)
