-- uses: opportunity_analysis
SELECT
    id,
    posting_date,
    posting_date::DATE AS posting_day,
    manufacturer,
    model,
    array_to_string(
        [
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(manufacturer || ' ' || model, '\pL+|\PL')
        ],
        ''
    ) AS manufacturer_model_display,
    year, vehicle_age, odometer, type, state, price_band, vehicle_age_band, mileage_band,
    price, prediction, lower_90, upper_90, width_90, absolute_error,
    prediction - price AS price_difference,
    price_difference / greatest(500, prediction) AS price_difference_percent,
    opportunity_90,
    CASE
        WHEN covered_90 THEN 'market consistent'
        WHEN relative_opportunity_gap_90 < 0.25 THEN 'weak signal'
        WHEN relative_opportunity_gap_90 < 0.5 THEN 'moderate signal'
        ELSE 'strong signal'
    END AS opportunity_strength,
    opportunity_gap_90,
    relative_opportunity_gap_90,
    dense_rank() OVER (ORDER BY opportunity_gap_90 DESC) AS opportunity_rank,
    CASE
        WHEN interval_width_ratio_90 < 0.5 THEN 'high confidence'
        WHEN interval_width_ratio_90 < 1 THEN 'moderate confidence'
        WHEN interval_width_ratio_90 < 2 THEN 'low confidence'
        ELSE 'very low confidence'
    END AS confidence_tier,
    interval_width_ratio_90,
    covered_90,
    opportunity_90 = 'potentially_underpriced' AS is_potential_opportunity,
    opportunity_90 = 'potentially_overpriced' AS is_potential_overpricing,
    covered_90 AS is_market_consistent,
    format('${:,}', round_even(price, 0)::BIGINT) AS asking_price_display,
    format('${:,}', round_even(prediction, 0)::BIGINT) AS predicted_price_display,
    format('${:,} – ${:,}', round_even(lower_90, 0)::BIGINT, round_even(upper_90, 0)::BIGINT)
        AS interval_90_display
FROM opportunity_analysis
