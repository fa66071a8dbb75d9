-- By brute force: every pair of regions with a song in common, then everything reachable.
WITH RECURSIVE heard AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS songs
    FROM (SELECT DISTINCT region, name, artist FROM $charted_songs WHERE source = 'lastfm')
), links AS (
    SELECT a.region, b.region AS other
    FROM heard a JOIN heard b USING (name, artist)
    GROUP BY a.region, b.region, a.songs, b.songs
    HAVING 2 * count(*) >= a.songs + b.songs - count(*)
), reachable AS (
    SELECT region, other FROM links
    UNION
    SELECT r.region, l.other FROM reachable r JOIN links l ON l.region = r.other
)
SELECT region, songs, min(other) AS group_region, count(*) AS group_size
FROM reachable JOIN (SELECT DISTINCT region, songs FROM heard) USING (region)
GROUP BY ALL
