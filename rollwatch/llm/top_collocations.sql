WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
onwards AS (
    SELECT lang, [word, lead(word) OVER piece, lead(word, 2) OVER piece, lead(word, 3) OVER piece] AS four
    FROM (SELECT serial, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
    WINDOW piece AS (PARTITION BY serial ORDER BY place)
),
grams AS (
    SELECT lang, size, array_to_string(four[:size], ' ') AS phrase
    FROM onwards, range(1, 5) sizes(size)
    WHERE four[size] IS NOT NULL
),
counted AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS a,
        (sum(count(*) FILTER (size = 1)) OVER (PARTITION BY lang))::BIGINT AS n,
        string_split(phrase, ' ') AS words
    FROM grams
    GROUP BY lang, phrase, size
    QUALIFY a >= 30
),
enclosed AS (
    SELECT lang, array_to_string(words[first_word:last_word], ' ') AS phrase, max(a) AS longer
    FROM counted, range(1, 4) firsts(first_word), range(2, 5) lasts(last_word)
    WHERE first_word < last_word AND last_word <= size AND last_word - first_word + 1 < size
    GROUP BY 1, 2
),
weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, c.n,
        (2000000::HUGEINT * c.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM counted) c
    JOIN counted head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counted tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest LEFT JOIN enclosed USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
