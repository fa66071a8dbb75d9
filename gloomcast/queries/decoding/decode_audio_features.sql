WITH elements AS (
    SELECT response_id, n, unnest(e) FROM $feature_bodies, unnest(elements) WITH ORDINALITY AS u(e, n)
)
SELECT id AS track_id, * EXCLUDE (id, response_id, n), response_id,
       count(*) OVER (PARTITION BY id) AS times_seen
FROM elements
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, n DESC) = 1
