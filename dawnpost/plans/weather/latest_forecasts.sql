SELECT *
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at DESC) = 1
