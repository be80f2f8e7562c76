-- uses: local_spans
SELECT user_id, tz, local_date, sum(seconds)::BIGINT AS tracked_seconds FROM local_spans GROUP BY ALL
