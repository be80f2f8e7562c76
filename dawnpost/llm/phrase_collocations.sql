WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([w[i : i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
        FROM worded, (VALUES (1), (2), (3)) AS sizes(size)
    )
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT c.*, k, first_part.f AS l, rest.f AS r,
           (1000000 * a::HUGEINT * a // (first_part.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS c
    JOIN counts AS first_part ON first_part.lang = c.lang AND first_part.words = c.words[:k]
    JOIN counts AS rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM worded GROUP BY lang
), standing AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM cuts JOIN totals USING (lang)
    WHERE NOT EXISTS (
        FROM inner_phrases AS i
        WHERE i.lang = cuts.lang AND i.words = cuts.words AND 100 * i.a >= 50 * cuts.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing
QUALIFY rank <= 2000
