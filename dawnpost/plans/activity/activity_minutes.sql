-- uses: rank_activities
SELECT user_id, pos, activity, seconds, round_even(seconds / 6, 0) / 10 AS minutes
FROM rank_activities
WHERE seconds > 6
