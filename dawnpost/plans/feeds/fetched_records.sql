-- The first listing of every id in every usable snapshot that holds a list.
-- uses: usable_snapshots
WITH lists AS (
    SELECT *, coalesce(body -> 'items', body) -> '$[*]' AS records FROM usable_snapshots
),
listed AS (
    SELECT feed, user_id, calendar_id, fetched_at, age, is_newest, body ->> 'timeZone' AS page_tz,
           unnest(records) AS record, generate_subscripts(records, 1) - 1 AS list_pos
    FROM lists
)
SELECT *, record ->> 'id' AS id, try_cast(id AS BIGINT) AS number
FROM listed
WHERE id IS NOT NULL AND (number IS NOT NULL OR feed IN ('calendars', 'events'))
QUALIFY row_number() OVER (PARTITION BY age, id ORDER BY list_pos) = 1
