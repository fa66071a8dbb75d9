WITH grid AS (
    SELECT *, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY)
                      FROM mood_history))::DATE AS date
    FROM sites
)
SELECT city, date, grid.country, grid.region, grid.lat, grid.lon,
       CASE WHEN h.source IS NULL THEN 'absent' ELSE 'unscored' END AS gap
FROM grid LEFT JOIN $history_without_nan h USING (city, date)
WHERE depression_index IS NULL
