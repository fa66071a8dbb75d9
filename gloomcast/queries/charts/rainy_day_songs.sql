WITH city_days AS (
    SELECT region, fetch_date, is_rainy
    FROM $observed_weather
    SEMI JOIN (SELECT * FROM $newest_charts WHERE source = 'lastfm' AND len(tracks) > 0)
        USING (region, fetch_date)
    WHERE is_rainy IS NOT NULL
)
SELECT name, artist, count(*) FILTER (is_rainy) AS rainy_days, count(*) FILTER (NOT is_rainy) AS dry_days,
       avg(is_rainy::INT) / (SELECT nullif(avg(is_rainy::INT), 0) FROM city_days) AS lift
FROM city_days
JOIN (SELECT DISTINCT * FROM $charted_songs WHERE source = 'lastfm') USING (region, fetch_date)
GROUP BY name, artist
