WITH playlists AS (
    SELECT region, fetch_date, tracks FROM $newest_charts WHERE source = 'spotify' AND len(tracks) > 0
), grid AS (
    SELECT region, unnest((SELECT list(DISTINCT fetch_date) FROM playlists)) AS fetch_date
    FROM (SELECT DISTINCT region FROM sites)
), chosen AS (
    SELECT grid.*, own.tracks IS NULL AS is_fallback, coalesce(own.tracks, world.tracks) AS tracks
    FROM grid
    LEFT JOIN playlists own USING (region, fetch_date)
    LEFT JOIN playlists world ON world.region = 'global' AND world.fetch_date = grid.fetch_date
)
SELECT region, fetch_date, (n - 1)::INT AS pos, is_fallback,
       t.track_id, t.name, t.artists[1] AS artist, t.valence
FROM chosen, unnest(tracks) WITH ORDINALITY AS u(t, n)
