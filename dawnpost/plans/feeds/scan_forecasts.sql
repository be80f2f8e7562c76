-- uses: fetched_forecasts
SELECT * EXCLUDE (alerts), len(alerts) AS n_alerts,
       if(len(alerts) = 0, '', array_to_string(alerts, chr(10))) AS alert_text
FROM fetched_forecasts
