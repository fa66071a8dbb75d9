SELECT snapshot_id, (n - 1)::INT AS pos, source, region, fetch_date, t.track_id, t.name,
       coalesce(array_to_string(t.artists, ','), '') AS artists,
       least(greatest(coalesce(t.valence, 0), 0), 1) AS valence,
       least(greatest(coalesce(t.energy, 0), 0), 1) AS energy,
       least(greatest(coalesce(t.danceability, 0), 0), 1) AS danceability,
       least(greatest(coalesce(t.acousticness, 0), 0), 1) AS acousticness,
       t.tempo, t.loudness
FROM (SELECT DISTINCT ON (snapshot_id) * FROM chart_snapshots), unnest(tracks) WITH ORDINALITY AS u(t, n)
