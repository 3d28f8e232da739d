-- uses: scored_segments, signal_half_width
SELECT
    * EXCLUDE half_width,
    abs(price - prediction) AS absolute_error,
    greatest(500, prediction - half_width) AS lower_90,
    prediction + half_width AS upper_90,
    upper_90 - lower_90 AS width_90,
    CASE
        WHEN price < lower_90 THEN 'potentially_underpriced'
        WHEN price > upper_90 THEN 'potentially_overpriced'
        ELSE 'market_consistent'
    END AS opportunity_90,
    CASE WHEN price < lower_90 THEN lower_90 - price ELSE greatest(price - upper_90, 0) END
        AS opportunity_gap_90,
    opportunity_gap_90 / greatest(500, prediction) AS relative_opportunity_gap_90,
    price BETWEEN lower_90 AND upper_90 AS covered_90,
    width_90 / greatest(500, prediction) AS interval_width_ratio_90
FROM (SELECT *, (FROM signal_half_width) AS half_width FROM scored_segments)
