SELECT city || '_' || date AS doc_id, city, country, region, date,
       lat AS location_lat, lon AS location_lon,
       COLUMNS('^temp_|_avg|_3h')::FLOAT, is_rainy, COLUMNS('^avg_')::FLOAT,
       track_count::INT AS track_count, depression_index::FLOAT AS depression_index,
       mood_category, computation_date, source
FROM $history_without_nan
WHERE date = (SELECT max(date) FROM mood_history)
