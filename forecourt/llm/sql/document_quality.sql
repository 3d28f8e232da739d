WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM recurring, range(3) AS steps (step) GROUP BY doc_id
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(regexp_extract_all('
        a an and are as at be by for from has have in is it not of on or that the this to was with
        auf das dem den der des die ein eine für ist mit nicht sich und von zu
        au dans de du en est et la le les ne pas pour que qui sur un une
        al con del el es las lo los no para por se su una y', '\S+')) AS listed (word)
), word_counts AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(word IN (FROM stop_words)) AS stops
    FROM placed GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, stops, nullif(len(lines), 0) AS n_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS bullets,
           len([1 FOR line IN lines IF regexp_matches(right(line, 8), '(\.{3}|…)\s*$')]) AS ellipses
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN word_counts USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_few_words', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        if(100 * stops < 3 * n_words, 'stop_words', NULL),
        if(100 * n_dup_lines > 50 * n_lines, 'repeated_lines', NULL),
        if(100 * bullets > 90 * n_lines, 'bullet_lines', NULL),
        if(100 * ellipses > 30 * n_lines, 'trailing_off_lines', NULL)) AS broken_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       broken_rules = '' AS kept, broken_rules
FROM judged
