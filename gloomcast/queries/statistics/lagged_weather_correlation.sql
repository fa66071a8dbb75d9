WITH wanted AS (
    SELECT variable, unnest(range(8))::INT AS lag_days
    FROM (SELECT unnest(['temp_avg', 'humidity_avg', 'clouds_avg', 'total_rain_3h',
                         'wind_speed_avg']) AS variable)
), readings AS (
    SELECT city, date, variable, x
    FROM $history_without_nan
    UNPIVOT (x FOR variable IN (temp_avg, humidity_avg, clouds_avg, total_rain_3h, wind_speed_avg))
), pairs AS (
    SELECT variable, lag_days, x, later.avg_valence AS y
    FROM readings
    JOIN wanted USING (variable)
    JOIN $history_without_nan later ON later.city = readings.city AND later.date = readings.date + lag_days
    WHERE y IS NOT NULL
)
SELECT variable, lag_days, count(x) AS n,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM wanted LEFT JOIN pairs USING (variable, lag_days)
GROUP BY ALL
