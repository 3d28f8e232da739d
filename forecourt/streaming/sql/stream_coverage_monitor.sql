-- uses: price_bands, signal_half_width
SELECT
    make_timestamp(epoch_us(posting_date))::DATE AS posting_day,
    label AS price_band,
    count(*) AS listing_count,
    count(*) FILTER (
        price BETWEEN greatest(500, prediction - half_width) AND prediction + half_width
    ) AS covered_count,
    covered_count / listing_count AS empirical_coverage,
    avg(abs(price - prediction)) AS mae
FROM (SELECT DISTINCT *, (FROM signal_half_width) AS half_width FROM scored_listings)
JOIN (SELECT DISTINCT * FROM posting_dates) USING (id)
JOIN price_bands ON price >= low AND price < high
WHERE isfinite(price) AND isfinite(prediction) AND posting_date IS NOT NULL
GROUP BY posting_day, price_band
