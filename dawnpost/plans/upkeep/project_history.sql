-- uses: fetched_projects, usable_snapshots
WITH fetches AS (
    SELECT age, fetched_at, row_number() OVER own AS nth, lead(fetched_at) OVER own AS next_fetched_at
    FROM usable_snapshots
    WHERE feed = 'projects'
    WINDOW own AS (PARTITION BY user_id ORDER BY age)
),
listings AS (
    SELECT *, nth - row_number() OVER (
               PARTITION BY user_id, project_id, project_name, project_order, project_indent
               ORDER BY nth) AS run
    FROM fetched_projects JOIN fetches USING (age)
)
SELECT user_id, project_id,
       row_number() OVER (PARTITION BY user_id, project_id ORDER BY min(nth)) AS version,
       project_name, project_order, project_indent,
       min(fetched_at) AS valid_from, last(next_fetched_at ORDER BY nth) AS valid_to
FROM listings
GROUP BY user_id, project_id, project_name, project_order, project_indent, run
