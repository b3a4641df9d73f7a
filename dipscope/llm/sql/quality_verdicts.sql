WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')) AS wording
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
          FROM texts)
), repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines WHERE words > 0 GROUP BY doc_id
), placed_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM placed_words
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated_windows AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeated_windows)
    GROUP BY doc_id
), boilerplate AS (
    SELECT doc_id, words
    FROM lines
    WHERE regexp_matches(line, '\pL')
    QUALIFY count(DISTINCT content) OVER (PARTITION BY source, wording)
        > greatest(5, 0.002 * count(DISTINCT content) OVER (PARTITION BY source))
), removed AS (
    SELECT doc_id, sum(words) AS n FROM boilerplate GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeated_lines.n, 0) AS n_dup_lines,
           coalesce(repeated_words.n, 0) AS n_repeat_words,
           coalesce(removed.n, 0)::BIGINT AS n_removed_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           n_removed_words > 0
               AND n_words - n_removed_words < greatest(20, 0.25 * n_words) AS depleted
    FROM texts
    LEFT JOIN repeated_lines USING (doc_id)
    LEFT JOIN repeated_words USING (doc_id)
    LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_words, depleted
FROM measured
