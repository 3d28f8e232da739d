SELECT abs(price - prediction) AS residual, row_number() OVER (ORDER BY residual) AS place
FROM calibration_scores
WHERE isfinite(price) AND isfinite(prediction)
