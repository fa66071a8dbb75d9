WITH pairs AS (
    SELECT variable, x, depression_index AS y
    FROM $scored_history
    UNPIVOT (x FOR variable IN (temp_avg, humidity_avg, clouds_avg, total_rain_3h, wind_speed_avg,
                                avg_valence, avg_energy, avg_danceability))
), correlations AS (
    SELECT variable, count(x) AS n,
           CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM (SELECT unnest(['temp_avg', 'humidity_avg', 'clouds_avg', 'total_rain_3h', 'wind_speed_avg',
                         'avg_valence', 'avg_energy', 'avg_danceability']) AS variable)
    LEFT JOIN pairs USING (variable)
    GROUP BY variable
), tested AS (
    SELECT variable, n, r, $student_t_p_value AS p_value
    FROM (SELECT *, n - 2 AS freedom, r * sqrt((n - 2) / abs(1 - r * r)) AS t FROM correlations)
)
SELECT *, CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**'
               WHEN p_value < 0.05 THEN '*' ELSE '' END AS significance
FROM tested
