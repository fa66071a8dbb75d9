WITH regions AS (
    SELECT region, max(city) AS city FROM sites GROUP BY region
), chosen AS (
    SELECT response_id, city
    FROM $chart_bodies JOIN regions USING (region)
    WHERE len(entries) > 0
      AND len(list_filter(entries, lambda e: e.name IS NULL OR e.artist.name IS NULL)) = 0
    QUALIFY row_number() OVER (
        PARTITION BY region, fetch_date ORDER BY country_name = 'global', response_id DESC) = 1
), features AS (
    SELECT * FROM song_features QUALIFY feature_id = max(feature_id) OVER (PARTITION BY name, artist)
), weather AS (
    SELECT city, fetch_date, is_rainy FROM $ingest_weather WHERE weather_date = fetch_date
)
SELECT region, fetch_date, pos, city, country_name,
       CASE is_rainy WHEN true THEN '[RAIN]' WHEN false THEN '[SUN]' ELSE '[NO WX]' END AS weather_mood,
       printf('lastfm_%s_%04d', left(country_name, 3), pos) AS track_id,
       name, artist, listeners, features.* EXCLUDE (feature_id, name, artist)
FROM $decode_chart_payloads
JOIN chosen USING (response_id)
JOIN features USING (name, artist)
LEFT JOIN weather USING (city, fetch_date)
WHERE pos < 50
