WITH deciding AS (
    SELECT country, fetch_date, city AS weather_city, is_rainy FROM $observed_weather
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY country, fetch_date)
)
SELECT region, fetch_date, country, weather_city,
       CASE WHEN weather_city IS NULL THEN '[NO WX]' WHEN is_rainy THEN '[RAIN]'
            ELSE '[SUN]' END AS weather_mood
FROM $newest_charts LEFT JOIN deciding USING (country, fetch_date)
WHERE source = 'lastfm'
