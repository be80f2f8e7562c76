-- uses: subscribed_events
SELECT *, count(*) OVER (PARTITION BY user_id, start_utc, summary) AS n_copies
FROM subscribed_events
QUALIFY row_number() OVER (PARTITION BY user_id, start_utc, summary
                           ORDER BY source_pos, event_id) = 1
