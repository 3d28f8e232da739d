-- uses: opportunity_analysis
SELECT
    row_number() OVER (ORDER BY opportunity_gap_90 DESC, id)::INTEGER AS position,
    id, manufacturer, model, price, prediction, lower_90, opportunity_gap_90
FROM opportunity_analysis
WHERE opportunity_90 = 'potentially_underpriced'
QUALIFY position <= 10
