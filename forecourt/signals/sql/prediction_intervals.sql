-- uses: conformal_quantiles
SELECT
    id,
    price,
    prediction,
    price - prediction AS residual,
    abs(residual) AS absolute_error,
    greatest(500, prediction - widths[1]) AS lower_80,
    prediction + widths[1] AS upper_80,
    upper_80 - lower_80 AS width_80,
    greatest(500, prediction - widths[2]) AS lower_90,
    prediction + widths[2] AS upper_90,
    upper_90 - lower_90 AS width_90,
    greatest(500, prediction - widths[3]) AS lower_95,
    prediction + widths[3] AS upper_95,
    upper_95 - lower_95 AS width_95
FROM (
    SELECT *, (SELECT list(quantile ORDER BY level_percent) FROM conformal_quantiles) AS widths
    FROM scored_listings
)
WHERE isfinite(price) AND isfinite(prediction)
