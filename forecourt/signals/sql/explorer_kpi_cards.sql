-- uses: view_members
SELECT
    filter_id,
    count(id) AS listings_analyzed,
    count(id) FILTER (is_potential_opportunity) AS underpriced,
    count(id) FILTER (is_market_consistent) AS market_consistent,
    count(id) FILTER (is_potential_overpricing) AS overpriced
FROM explorer_filters
LEFT JOIN view_members USING (filter_id)
GROUP BY filter_id
