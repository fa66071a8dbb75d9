SELECT source, region, fetch_date,
       avg(valence ORDER BY pos) AS avg_valence, avg(energy ORDER BY pos) AS avg_energy,
       avg(danceability ORDER BY pos) AS avg_danceability,
       avg(acousticness ORDER BY pos) AS avg_acousticness,
       avg(tempo ORDER BY pos) AS avg_tempo, avg(loudness ORDER BY pos) AS avg_loudness,
       count(track_id) AS track_count
FROM $format_tracks
GROUP BY ALL
