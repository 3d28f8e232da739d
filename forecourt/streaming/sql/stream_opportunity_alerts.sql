-- uses: median_priced_ads
SELECT * EXCLUDE role
FROM median_priced_ads
WHERE role = 'update' AND opportunity_90 != 'market_consistent'
