-- uses: view_members
SELECT
    filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY opportunity_gap_90 DESC, id)::INTEGER
        AS position,
    id, manufacturer_model_display, price, prediction, lower_90, upper_90, opportunity_90,
    opportunity_gap_90, opportunity_rank
FROM view_members
QUALIFY position <= 100
