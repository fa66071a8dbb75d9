-- The history with NaN as null.
SELECT city, country, region, date, lat, lon,
       CASE WHEN NOT isnan(COLUMNS('^temp_|_avg|_3h')) THEN COLUMNS('^temp_|_avg|_3h') END, is_rainy,
       CASE WHEN NOT isnan(COLUMNS('^avg_')) THEN COLUMNS('^avg_') END, track_count,
       CASE WHEN NOT isnan(depression_index) THEN depression_index END AS depression_index,
       mood_category, computation_date, source
FROM mood_history
