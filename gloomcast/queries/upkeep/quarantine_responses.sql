WITH responses (feed, response_id, request_key, fetch_date, payload, has_data, complete) AS (
    SELECT 'chart', response_id, region, fetch_date, payload, entries IS NOT NULL,
           len(list_filter(entries, lambda e: e.name IS NULL OR e.artist.name IS NULL)) = 0
    FROM $chart_bodies
    UNION ALL
    SELECT 'playlist', response_id, region, fetch_date, payload, body.items IS NOT NULL, true
    FROM $playlist_bodies
    UNION ALL
    SELECT 'features', response_id, region, fetch_date, payload, elements IS NOT NULL, true
    FROM $feature_bodies
    UNION ALL
    SELECT endpoint, response_id, city, fetch_date, payload, slots IS NOT NULL, complete
    FROM $forecast_bodies
    UNION ALL
    SELECT endpoint, response_id, city, fetch_date, payload, b.main IS NOT NULL, complete
    FROM $current_bodies
    UNION ALL
    SELECT endpoint, response_id, city, fetch_date, payload, d IS NOT NULL, complete
    FROM $archive_bodies
)
SELECT feed, response_id, request_key, fetch_date,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN NOT has_data THEN 'no_data'
            WHEN NOT complete THEN 'missing_field' END AS reason
FROM responses
WHERE reason IS NOT NULL
