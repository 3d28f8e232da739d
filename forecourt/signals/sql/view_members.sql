-- uses: opportunity_bi_extract
SELECT filter_id, ad.*
FROM explorer_filters
JOIN opportunity_bi_extract AS ad
    ON (coalesce(len(states), 0) = 0 OR list_contains(states, state))
    AND (coalesce(len(manufacturers), 0) = 0 OR list_contains(manufacturers, manufacturer))
    AND (coalesce(len(vehicle_types), 0) = 0 OR list_contains(vehicle_types, type))
    AND (coalesce(len(price_bands), 0) = 0 OR list_contains(price_bands, price_band))
    AND (coalesce(len(confidence_tiers), 0) = 0 OR list_contains(confidence_tiers, confidence_tier))
    AND (
        coalesce(len(signal_strengths), 0) = 0
        OR list_contains(signal_strengths, opportunity_strength)
    )
