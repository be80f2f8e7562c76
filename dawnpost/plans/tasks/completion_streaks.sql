-- uses: completion_counts
WITH beginnings AS (
    SELECT user_id, local_date AS first_date FROM completion_counts
    EXCEPT
    SELECT user_id, local_date + 1 FROM completion_counts
)
SELECT c.user_id, first_date, max(local_date) AS last_date, count(*) AS n_days,
       sum(c.n_completed)::BIGINT AS n_completed,
       row_number() OVER (PARTITION BY c.user_id ORDER BY count(*) DESC, first_date DESC) = 1
           AS is_longest
FROM completion_counts c ASOF JOIN beginnings b ON c.user_id = b.user_id AND local_date >= first_date
GROUP BY c.user_id, first_date
