WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
sightings AS (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (
    SELECT lang, term, count(*) AS in_language
    FROM sightings GROUP BY ALL HAVING count(DISTINCT document) >= 3
),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, in_language, coalesce(occurrences, 0) AS occurrences
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM sightings GROUP BY ALL)
        USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, occurrences,
        1 + 1000000000::HUGEINT * (occurrences + 1) // sum(occurrences + 1) OVER own AS p,
        1 + 1000000000::HUGEINT * (in_language + 1) // sum(in_language + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN pairs USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares WHERE occurrences > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
