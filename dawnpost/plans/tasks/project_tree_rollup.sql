WITH RECURSIVE outline AS (
    SELECT user_id, project_id, coalesce(project_name, '') AS name,
           coalesce(project_indent, 1) AS indent,
           row_number() OVER (PARTITION BY user_id ORDER BY project_order NULLS LAST, project_id) AS pos,
           (SELECT count(DISTINCT task_id) FROM tasks t
            WHERE t.user_id = projects.user_id AND t.project_id = projects.project_id) AS n_open
    FROM projects
),
parented AS (
    SELECT *, (SELECT max_by(project_id, pos) FROM outline above
               WHERE above.user_id = own.user_id AND above.pos < own.pos AND above.indent < own.indent)
                  AS parent_id
    FROM outline own
),
tree AS (
    SELECT user_id, project_id, parent_id, n_open, [project_id] AS line, name AS path
    FROM parented WHERE parent_id IS NULL
    UNION ALL
    SELECT child.user_id, child.project_id, child.parent_id, child.n_open,
           line || [child.project_id], path || ' / ' || name
    FROM tree JOIN parented child ON child.user_id = tree.user_id AND child.parent_id = tree.project_id
)
SELECT user_id, project_id, parent_id, line[1] AS root_id, len(line) - 1 AS depth, path, n_open,
       (SELECT sum(n_open)::BIGINT FROM tree below
        WHERE below.user_id = own.user_id AND list_contains(below.line, own.project_id))
           AS n_open_subtree
FROM tree own
