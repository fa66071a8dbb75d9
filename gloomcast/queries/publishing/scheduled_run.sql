WITH charts AS (SELECT *, 'spotify' AS source FROM $ingest_playlist_charts)
SELECT doc_id, city, country, region, date, lat, lon,
       COLUMNS('^temp_|_avg|_3h')::FLOAT, is_rainy, COLUMNS('^avg_')::FLOAT,
       track_count::INT AS track_count, depression_index::FLOAT AS depression_index,
       mood_category, computation_date, source
FROM $documents_of_charts
