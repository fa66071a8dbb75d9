WITH mood AS (
    SELECT region, fetch_date,
           avg(valence ORDER BY pos) AS avg_valence, avg(energy ORDER BY pos) AS avg_energy,
           avg(danceability ORDER BY pos) AS avg_danceability,
           avg(acousticness ORDER BY pos) AS avg_acousticness,
           avg(tempo ORDER BY pos) AS avg_tempo, avg(loudness ORDER BY pos) AS avg_loudness,
           count(track_id) AS track_count
    FROM $format_tracks_neutral
    GROUP BY ALL
), paired AS (
    SELECT *, (1 - avg_valence) * (1 + CASE WHEN is_rainy THEN 3e-1 ELSE 0 END
                                   + clouds_avg / 100 * 2e-1 + humidity_avg / 100 * 1e-1) AS score
    FROM $observed_weather JOIN mood USING (region, fetch_date)
)
SELECT city, country, region, date, lat, lon,
       temp_avg, temp_min, temp_max, humidity_avg, clouds_avg, wind_speed_avg, total_rain_3h, is_rainy,
       round(COLUMNS('^avg_')::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE, track_count,
       round(score::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE AS depression_index,
       CASE WHEN score < 3e-1 THEN 'Happy & Sunny'
            WHEN score < 6e-1 THEN 'Slightly Melancholic'
            WHEN score < 9e-1 THEN 'Moderately Sad'
            WHEN score < 12e-1 THEN 'Quite Depressed'
            WHEN score >= 12e-1 THEN 'Deeply Depressed' END AS mood_category,
       date AS computation_date, 'lastfm' AS source
FROM paired
