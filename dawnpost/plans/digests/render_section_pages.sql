-- uses: user_sections, section_lines
WITH placed AS (
    SELECT *, (sum(strlen(line)) OVER (PARTITION BY user_id, section ORDER BY pos) - strlen(line))
              // 1024 AS stretch
    FROM section_lines
)
SELECT user_id, section, row_number() OVER (PARTITION BY user_id, section ORDER BY stretch) AS page,
       count(*) OVER (PARTITION BY user_id, section) AS n_pages, count(pos) AS n_rows,
       coalesce('<table class="table table-striped">' || string_agg(line, '' ORDER BY pos) || '</table>',
                when_empty) AS html
FROM user_sections LEFT JOIN placed USING (user_id, section)
GROUP BY user_id, section, when_empty, stretch
