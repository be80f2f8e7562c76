-- uses: shared_meetings
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_meetings DESC, partner_id) AS pos,
       partner_id, n_meetings
FROM shared_meetings
QUALIFY pos <= 5
