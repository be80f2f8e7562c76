-- The zone names, without the three-letter aliases that ICU adds to IANA's.
SELECT name AS tz
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory'
  AND (length(name) <> 3
       OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
