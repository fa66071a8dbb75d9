WITH grid AS (
    SELECT * FROM (SELECT DISTINCT source FROM chart_snapshots),
        (SELECT region FROM chart_snapshots UNION SELECT region FROM weather_snapshots UNION SELECT region FROM sites),
        (SELECT fetch_date FROM chart_snapshots UNION SELECT fetch_date FROM weather_snapshots)
), counted AS (
    SELECT source, region, fetch_date, track_count AS declared_tracks,
           coalesce(t.n, 0) AS formatted_tracks, coalesce(s.n, 0) AS site_count,
           coalesce(w.n, 0) AS weather_cities, coalesce(i.n, 0) AS scored_cities, snapshot_id
    FROM grid
    LEFT JOIN $newest_charts USING (source, region, fetch_date)
    LEFT JOIN (SELECT source, region, fetch_date, count(*) AS n FROM $format_tracks GROUP BY ALL) AS t
        USING (source, region, fetch_date)
    LEFT JOIN (SELECT region, count(*) AS n FROM sites GROUP BY ALL) AS s USING (region)
    LEFT JOIN (
        SELECT region, fetch_date, count(DISTINCT city) AS n FROM $format_weather
        WHERE weather_date = fetch_date GROUP BY ALL
    ) AS w USING (region, fetch_date)
    LEFT JOIN (
        SELECT source, region, date AS fetch_date, count(depression_index) AS n FROM $city_day_index GROUP BY ALL
    ) AS i USING (source, region, fetch_date)
)
SELECT * EXCLUDE (snapshot_id),
       CASE WHEN snapshot_id IS NULL THEN 'no_chart'
            WHEN declared_tracks <> formatted_tracks THEN 'count_mismatch'
            WHEN formatted_tracks = 0 THEN 'empty_chart'
            WHEN weather_cities < site_count THEN 'weather_missing'
            WHEN scored_cities < weather_cities THEN 'unscored'
            ELSE 'ok' END AS status
FROM counted
