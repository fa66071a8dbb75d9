-- Each entry of the newest charts that has both a name and a first artist.
SELECT source, region, fetch_date, t.name AS name, t.artists[1] AS artist
FROM $newest_charts, unnest(tracks) AS u(t)
WHERE t.name IS NOT NULL AND t.artists[1] IS NOT NULL
