WITH pages AS (
    SELECT * FROM $playlist_bodies WHERE body.items IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY region, fetch_date, page)
)
SELECT region, fetch_date,
       (row_number() OVER (PARTITION BY region, fetch_date ORDER BY page, n) - 1)::INT AS pos,
       page, i.track.id AS track_id, i.track.name AS name,
       coalesce([a.name FOR a IN i.track.artists], []) AS artists
FROM pages, unnest(body.items) WITH ORDINALITY AS u(i, n)
WHERE i.track.id <> ''
