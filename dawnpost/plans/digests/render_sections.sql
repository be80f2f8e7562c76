-- uses: user_sections, section_lines
SELECT user_id, section, count(pos) AS n_rows,
       coalesce('<table class="table table-striped">' || string_agg(line, '' ORDER BY pos) || '</table>',
                when_empty) AS html
FROM user_sections LEFT JOIN section_lines USING (user_id, section)
GROUP BY user_id, section, when_empty
