WITH records (dataset, date, region, city) AS (
    SELECT 'tracks', fetch_date, region, city FROM $newest_charts, unnest(tracks)
    UNION ALL SELECT 'weather', fetch_date, region, city FROM $format_weather
    UNION ALL SELECT 'combined', date, region, city FROM mood_history
)
SELECT dataset, coalesce(date::VARCHAR, 'all') AS day, count(*) AS row_count,
       count(DISTINCT region) AS regions, count(DISTINCT city) AS cities
FROM records
GROUP BY dataset, ROLLUP (date)
