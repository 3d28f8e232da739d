-- uses: conformal_quantiles
SELECT quantile FROM conformal_quantiles WHERE level_percent = 90
