SELECT DISTINCT 'raw/' || dataset || '/' || fetch_date || '/' || response_id || '.json' AS path,
       dataset, fetch_date AS date, strlen(payload) AS size_bytes, sha256(payload) AS sha256
FROM (
    SELECT 'lastfm' AS dataset, fetch_date, response_id, payload FROM chart_responses
    UNION ALL
    SELECT 'spotify', fetch_date, response_id, payload FROM playlist_pages
)
WHERE payload IS NOT NULL
