WITH records (layer, dataset, date, place) AS (
    SELECT 'raw', source, fetch_date, region FROM $newest_charts
    UNION ALL SELECT 'raw', 'weather', fetch_date, city FROM $newest_weather
    UNION ALL SELECT 'formatted', source, fetch_date, region FROM $format_tracks
    UNION ALL SELECT 'formatted', 'weather', fetch_date, city FROM $format_weather
    UNION ALL SELECT 'combined', source, date, city FROM mood_history
)
SELECT layer, dataset, date, count(*) AS record_count, count(DISTINCT place) AS place_count
FROM records
GROUP BY ALL
