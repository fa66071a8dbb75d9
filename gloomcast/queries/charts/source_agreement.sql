WITH songs AS (
    SELECT region, fetch_date, bool_or(source = 'lastfm') AS heard, bool_or(source = 'spotify') AS listed
    FROM $charted_songs
    GROUP BY region, fetch_date, name, artist
), counts AS (
    SELECT region, fetch_date, count(*) FILTER (heard) AS a, count(*) FILTER (listed) AS b,
           count(*) FILTER (heard AND listed) AS shared, count(*) FILTER (heard OR listed) AS either
    FROM songs
    GROUP BY ALL
), mood AS $region_mood
SELECT region, fetch_date, coalesce(a, 0)::INT AS lastfm_songs, coalesce(b, 0)::INT AS spotify_songs,
       coalesce(shared, 0)::INT AS shared_songs, shared / nullif(either, 0) AS overlap,
       l.avg_valence AS lastfm_valence, s.avg_valence AS spotify_valence
FROM mood l JOIN mood s USING (region, fetch_date) LEFT JOIN counts USING (region, fetch_date)
WHERE l.source = 'lastfm' AND s.source = 'spotify'
