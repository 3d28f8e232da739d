-- uses: ranked_residuals, scored_segments
WITH RECURSIVE days AS (
    SELECT
        posting_date::DATE AS posting_day,
        list({'price': price, 'prediction': prediction}) AS ads,
        row_number() OVER (ORDER BY posting_day) AS number,
        (SELECT count(*) FROM ranked_residuals) AS total
    FROM scored_segments
    GROUP BY posting_day
),
steps(number, posting_day, listing_count, working_level, quantile, empirical_coverage) AS (
    SELECT 0::BIGINT, NULL::DATE, 0::BIGINT, 0.9::DOUBLE, NULL::DOUBLE, 0.9::DOUBLE
    UNION ALL
    SELECT
        number,
        posting_day,
        len(ads),
        level,
        residual,
        len([
            ad FOR ad IN ads
            IF ad.price >= greatest(500, ad.prediction - residual)
                AND ad.price <= ad.prediction + residual
        ]) / len(ads)
    FROM (
        SELECT
            days.*,
            least(greatest(working_level + 0.5 * (0.9::DOUBLE - empirical_coverage), 0.5), 0.999)
                AS level
        FROM steps
        JOIN days ON days.number = steps.number + 1
    )
    JOIN ranked_residuals ON place = least(total, ceil((total + 1) * level)::BIGINT + 1)
)
SELECT * EXCLUDE number FROM steps WHERE number > 0
