-- The first entry that each newest weather snapshot has for its own day.
SELECT snapshot_id, city, country, region, lat, lon, fetch_date, unnest(d)
FROM (SELECT *, list_filter(forecast_daily, lambda d: d.date = fetch_date)[1] AS d FROM $newest_weather)
WHERE d IS NOT NULL
