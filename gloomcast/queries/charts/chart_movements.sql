WITH charts AS (
    SELECT *, lag(fetch_date) OVER (PARTITION BY source, region ORDER BY fetch_date) AS previous_date
    FROM $newest_charts WHERE len(tracks) > 0
), songs AS (
    SELECT source, region, fetch_date, t.name AS name, t.artists[1] AS artist, (min(n) - 1)::INT AS pos,
           sum(least(greatest(coalesce(t.valence, 0), 0), 1)) / max(len(tracks)) AS part
    FROM charts, unnest(tracks) WITH ORDINALITY AS u(t, n)
    WHERE t.name IS NOT NULL AND t.artists[1] IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), comparisons AS (
    SELECT source, region, fetch_date, previous_date FROM charts WHERE previous_date IS NOT NULL
), earlier AS (
    SELECT c.*, name, artist, pos AS previous_pos, part AS previous_part
    FROM comparisons AS c
    JOIN songs AS s ON (s.source, s.region, s.fetch_date) = (c.source, c.region, c.previous_date)
), debuts AS (
    SELECT source, region, name, artist, min(fetch_date) AS debut FROM songs GROUP BY ALL
)
SELECT source, region, fetch_date, name, artist, previous_date, pos, previous_pos,
       CASE WHEN pos IS NULL THEN 'exit' WHEN debut = fetch_date THEN 'new'
            WHEN previous_pos IS NULL THEN 'return' WHEN pos < previous_pos THEN 'up'
            WHEN pos > previous_pos THEN 'down' ELSE 'same' END AS movement,
       coalesce(part, 0) AS valence_part, coalesce(previous_part, 0) AS previous_valence_part
FROM (
    SELECT * FROM (SELECT * FROM comparisons JOIN songs USING (source, region, fetch_date))
    FULL JOIN earlier USING (source, region, fetch_date, previous_date, name, artist)
) JOIN debuts USING (source, region, name, artist)
