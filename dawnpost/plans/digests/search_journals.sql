-- uses: journal_texts
WITH terms (search, word) AS (
    VALUES ('invoice', 'invoice'), ('Birthday CAKE', 'birthday'), ('Birthday CAKE', 'cake'),
           ('review release notes', 'review'), ('review release notes', 'release'),
           ('review release notes', 'notes'), ('caf' || chr(233), 'caf' || chr(233))
),
worded AS (
    SELECT *, regexp_extract_all(
                  translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[\p{L}\p{Nd}]+') AS words,
           count(*) OVER own AS n_lines, avg(len(words)) OVER own AS usual
    FROM journal_texts
    WHERE len(words) > 0
    WINDOW own AS (PARTITION BY user_id)
),
found AS (
    SELECT *, len(list_filter(words, lambda own: own = word)) AS f,
           count(*) OVER (PARTITION BY user_id, search, word) AS n
    FROM worded JOIN terms ON list_contains(words, word)
),
scored AS (
    SELECT user_id, search, report_date, section, pos, text,
           sum(ln(1 + (n_lines - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 0.3 + 0.9 * len(words) / usual)) AS score
    FROM found
    GROUP BY ALL
)
SELECT user_id, search,
       row_number() OVER (PARTITION BY user_id, search
                          ORDER BY round(score, 6) DESC, report_date DESC, section, pos) AS rank,
       report_date, section, pos, text, score
FROM scored
QUALIFY rank <= 10
