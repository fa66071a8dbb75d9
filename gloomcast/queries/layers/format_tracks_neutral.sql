SELECT region, fetch_date, (n - 1)::INT AS pos, t.track_id, t.name, t.artists[1] AS artist,
       coalesce(t.danceability, 0.5) AS danceability, coalesce(t.energy, 0.5) AS energy,
       t.key, t.loudness, t.mode, t.speechiness, t.acousticness, t.instrumentalness, t.liveness,
       coalesce(t.valence, 0.5) AS valence, t.tempo, t.duration_ms, t.time_signature,
       t.lastfm_listeners AS listeners, fetch_date AS ingestion_date
FROM $newest_charts, unnest(tracks) WITH ORDINALITY AS u(t, n)
WHERE source = 'lastfm'
