SELECT *
FROM (
    SELECT
        id,
        coalesce(scores, 0) AS scored_rows,
        coalesce(dates, 0) AS date_rows,
        CASE
            WHEN scores > 1 THEN 'repeated_score'
            WHEN dates > 1 THEN 'repeated_date'
            WHEN scores = 1 AND posting_date IS NULL THEN 'missing_date'
        END AS problem
    FROM (SELECT id, count(*) AS scores FROM scored_listings GROUP BY id)
    FULL JOIN (
        SELECT id, count(*) AS dates, max(posting_date) AS posting_date
        FROM posting_dates GROUP BY id
    ) USING (id)
)
WHERE problem IS NOT NULL
