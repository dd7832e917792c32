WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_id, place, string_agg(word, ' ') OVER eight AS passage FROM placed
    WINDOW eight AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, passage) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY row_id
),
lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM texts
),
counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(text, '[0-9]')) AS n_digits
    FROM lined LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 4 * n_symbols <= n_words AND 2 * n_dup_lines <= n_lines
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * greatest(n_capitals, n_digits) <= word_chars AS kept
FROM counts
