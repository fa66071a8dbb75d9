-- The first entry for each date in each newest weather snapshot, with its days of lead.
SELECT *, (weather_date - fetch_date)::INT AS lead_days
FROM $format_weather
WHERE weather_date IS NOT NULL
QUALIFY pos = min(pos) OVER (PARTITION BY city, fetch_date, weather_date)
