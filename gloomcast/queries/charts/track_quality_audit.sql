WITH readings AS (
    SELECT source, region, fetch_date, feature, x
    FROM (SELECT source, region, fetch_date, unnest(tracks, max_depth := 2) FROM $newest_charts)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (
        danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence))
)
SELECT source, fetch_date, feature, count(*) AS track_rows, count(*) - count(x) AS missing,
       count(*) FILTER (x < 0) AS below_zero, count(*) FILTER (x > 1) AS above_one,
       count(DISTINCT region) - count(DISTINCT region) FILTER (x IS NOT NULL) AS blank_charts
FROM readings
GROUP BY ALL
