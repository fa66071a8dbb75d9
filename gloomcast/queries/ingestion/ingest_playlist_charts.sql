WITH pages AS (
    SELECT *, min(page) FILTER (coalesce(body.next, '') = '') OVER (PARTITION BY region, fetch_date) AS last_page
    FROM (
        SELECT * FROM $playlist_bodies WHERE body.items IS NOT NULL
        QUALIFY response_id = max(response_id) OVER (PARTITION BY region, fetch_date, page)
    )
), playlists AS (
    SELECT region, fetch_date, last_page, sum(len(body.items)) AS item_count
    FROM pages WHERE page <= last_page
    GROUP BY ALL
    HAVING list(page ORDER BY page) = range(count(*))
), batches AS (
    SELECT * FROM $feature_bodies JOIN playlists USING (region, fetch_date)
    WHERE elements IS NOT NULL AND page * 100 < item_count
    QUALIFY response_id = max(response_id) OVER (PARTITION BY region, fetch_date, page)
), complete AS (
    SELECT region, fetch_date FROM batches GROUP BY ALL HAVING list(page ORDER BY page) = range(count(*))
), items AS (
    SELECT region, fetch_date, track_id AS id, name, artists
    FROM $decode_playlist_pages JOIN playlists USING (region, fetch_date)
    WHERE page <= last_page
    QUALIFY pos = max(pos) OVER (PARTITION BY region, fetch_date, track_id)
), features AS (
    SELECT region, fetch_date, page, n, unnest(e) FROM batches, unnest(elements) WITH ORDINALITY AS u(e, n)
)
SELECT region, fetch_date,
       (row_number() OVER (PARTITION BY region, fetch_date ORDER BY page, n) - 1)::INT AS pos,
       id AS track_id, name, artists, features.* EXCLUDE (region, fetch_date, page, n, id)
FROM features JOIN complete USING (region, fetch_date) JOIN items USING (region, fetch_date, id)
