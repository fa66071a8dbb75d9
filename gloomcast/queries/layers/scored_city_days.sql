-- Combined rows from the enclosing query's `mood` (chart means) and `weather` (observed days).
WITH paired AS (
    SELECT *, (1 - avg_valence) * (1 + CASE WHEN is_rainy THEN 3e-1 ELSE 0 END
                                   + clouds_avg / 100 * 2e-1 + humidity_avg / 100 * 1e-1) AS score
    FROM weather JOIN mood USING (region, fetch_date)
)
SELECT city, country, region, fetch_date AS date, lat, lon,
       temp_avg, temp_min, temp_max, humidity_avg, clouds_avg, wind_speed_avg, total_rain_3h, is_rainy,
       printf('%.0f', COLUMNS('^avg_') * 1e4)::DOUBLE / 1e4, track_count,
       printf('%.0f', score * 1e4)::DOUBLE / 1e4 AS depression_index,
       CASE WHEN score <= 3e-1 THEN 'Happy & Sunny'
            WHEN score <= 6e-1 THEN 'Slightly Melancholic'
            WHEN score <= 9e-1 THEN 'Moderately Sad'
            WHEN score <= 12e-1 THEN 'Quite Depressed'
            WHEN score > 12e-1 THEN 'Deeply Depressed' END AS mood_category,
       fetch_date AS computation_date, source
FROM paired
