SELECT source, region, fetch_date, (n - 1)::INT AS pos, t.track_id, t.name,
       coalesce(array_to_string(t.artists, ','), '') AS artists,
       least(greatest(coalesce(t.danceability, 0), 0), 1) AS danceability,
       least(greatest(coalesce(t.energy, 0), 0), 1) AS energy,
       t.key, t.loudness, t.mode,
       least(greatest(coalesce(t.speechiness, 0), 0), 1) AS speechiness,
       least(greatest(coalesce(t.acousticness, 0), 0), 1) AS acousticness,
       least(greatest(coalesce(t.instrumentalness, 0), 0), 1) AS instrumentalness,
       least(greatest(coalesce(t.liveness, 0), 0), 1) AS liveness,
       least(greatest(coalesce(t.valence, 0), 0), 1) AS valence,
       t.tempo, t.duration_ms, t.time_signature,
       CASE WHEN source = 'lastfm' THEN coalesce(t.lastfm_listeners, 0) END AS listeners
FROM $newest_charts, unnest(tracks) WITH ORDINALITY AS u(t, n)
