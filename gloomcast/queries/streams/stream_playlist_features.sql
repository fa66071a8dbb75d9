WITH items AS (
    SELECT region, fetch_date, i.track.id AS track_id, i.track.name AS name
    FROM $playlist_bodies, unnest(body.items) WITH ORDINALITY AS u(i, n)
    WHERE track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY region, fetch_date, track_id ORDER BY response_id DESC, n DESC) = 1
), features AS (
    SELECT region, fetch_date, e.id AS track_id, e
    FROM $feature_bodies, unnest(elements) WITH ORDINALITY AS u(e, n)
    QUALIFY row_number() OVER (PARTITION BY region, fetch_date, track_id ORDER BY response_id DESC, n DESC) = 1
)
SELECT items.*, e IS NOT NULL AS matched, e.valence, e.energy, e.tempo
FROM items LEFT JOIN features USING (region, fetch_date, track_id)
