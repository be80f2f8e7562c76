-- uses: usable_snapshots
WITH report_rows AS (
    SELECT user_id, report_date, body ->> '$.row_headers[*]' AS headers,
           unnest(body -> '$.rows[*]') ->> '$[*]' AS cells,
           generate_subscripts(body -> '$.rows[*]', 1) AS pos
    FROM usable_snapshots
    WHERE feed = 'activity' AND is_newest
)
SELECT user_id, report_date, pos, cells[list_position(headers, 'Activity')] AS activity,
       try_cast(regexp_extract(cells[list_position(headers, 'Time Spent (seconds)')], '^-?\d+$')
                AS BIGINT) AS seconds,
       round_even(seconds / 6, 0) / 10 AS minutes
FROM report_rows
