WITH tracks AS (
    SELECT country, t.artists[1] AS artist, t
    FROM $newest_charts, unnest(tracks) AS u(t)
    WHERE source = 'lastfm' AND country IS NOT NULL AND t.artists[1] IS NOT NULL
), places AS (
    SELECT country, artist, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, artist) AS place
    FROM tracks
    GROUP BY country, artist
)
SELECT country, least(place, 11)::INT AS rank, if(place > 10, 'Other', artist) AS bucket,
       place > 10 AS is_other, count(*) AS entries,
       sum(coalesce(t.lastfm_listeners, 0))::BIGINT AS listeners,
       avg(least(greatest(coalesce(t.valence, 0), 0), 1)) AS mean_valence
FROM tracks JOIN places USING (country, artist)
GROUP BY ALL
