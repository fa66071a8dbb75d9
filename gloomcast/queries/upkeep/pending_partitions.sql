WITH days AS (
    SELECT unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT fetch_date FROM chart_snapshots UNION SELECT fetch_date FROM weather_snapshots)
), counts AS (
    SELECT s.source, day AS date,
           (SELECT count(DISTINCT region) FROM chart_snapshots c
            WHERE c.source = s.source AND fetch_date = day) AS chart_regions,
           (SELECT count(DISTINCT city) FROM weather_snapshots WHERE fetch_date = day) AS weather_cities,
           (SELECT count(*) FROM mood_history h WHERE h.date = day) AS combined_rows
    FROM (SELECT DISTINCT source FROM chart_snapshots) s, days
)
SELECT *, CASE WHEN combined_rows > 0 THEN 'done'
               WHEN chart_regions > 0 AND weather_cities > 0 THEN 'pending'
               ELSE 'waiting' END AS status
FROM counts
