WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, [source] AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded,
        [regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                        '[0-9]+', '0', 'g') FOR line IN worded] AS normalized
    FROM documents
),
windows AS (
    SELECT serial, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS spelt
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW onward AS (PARTITION BY serial ORDER BY place)
),
repeats AS (
    SELECT serial, count(DISTINCT place + step) AS n_repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY serial, spelt) > 1),
        range(3) steps(step)
    GROUP BY serial
),
boilerplate AS (
    SELECT host, line
    FROM (SELECT host, unnest(list_distinct(normalized)) AS line
          FROM (SELECT DISTINCT host, normalized FROM docs))
    GROUP BY host, line
    HAVING count(*) > 4
),
removals AS (
    SELECT serial, count(*) AS n_lines, sum(len(string_split(line, ' ')))::BIGINT AS n_gone
    FROM (SELECT serial, host, unnest(normalized) AS line FROM docs)
    JOIN boilerplate USING (host, line)
    GROUP BY serial
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(worded) - len(list_distinct(worded)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(n_gone, 0) >= greatest(50, n_gone) AS kept,
    coalesce(n_lines, 0) AS n_removed_lines,
    coalesce(n_gone, 0) AS n_removed_words
FROM docs LEFT JOIN repeats USING (serial) LEFT JOIN removals USING (serial)
