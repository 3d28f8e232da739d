-- uses: median_priced_ads
SELECT * EXCLUDE (role, update_id), opportunity_gap_90 / prediction AS relative_opportunity_gap_90
FROM median_priced_ads
WHERE role = 'test'
