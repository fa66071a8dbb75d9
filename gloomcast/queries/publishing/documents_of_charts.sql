-- The published documents for the enclosing query's `charts`, which are flat and not yet cleaned.
WITH mood AS (
    SELECT source, region, fetch_date,
           avg(least(greatest(coalesce(valence, 0), 0), 1) ORDER BY pos) AS avg_valence,
           avg(least(greatest(coalesce(energy, 0), 0), 1) ORDER BY pos) AS avg_energy,
           avg(least(greatest(coalesce(danceability, 0), 0), 1) ORDER BY pos) AS avg_danceability,
           avg(least(greatest(coalesce(acousticness, 0), 0), 1) ORDER BY pos) AS avg_acousticness,
           avg(tempo ORDER BY pos) AS avg_tempo, avg(loudness ORDER BY pos) AS avg_loudness,
           count(track_id) AS track_count
    FROM charts
    GROUP BY ALL
), weather AS (
    SELECT * FROM $ingest_weather WHERE weather_date = fetch_date
)
SELECT city || '_' || date AS doc_id, * FROM $scored_city_days
