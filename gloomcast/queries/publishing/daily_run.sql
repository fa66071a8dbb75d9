WITH charts AS (
    SELECT *, 'lastfm' AS source FROM $ingest_listener_charts
    WHERE fetch_date = (SELECT max(fetch_date) FROM chart_responses)
)
SELECT * FROM $documents_of_charts
