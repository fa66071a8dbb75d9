WITH RECURSIVE mentions AS (
    SELECT DISTINCT * FROM (
        SELECT t.name AS name, t.artists[1] AS artist, if(source = 'spotify', t.track_id, NULL) AS id,
               NULL::BIGINT AS feature_id
        FROM (SELECT source, unnest(tracks) AS t FROM chart_snapshots)
        UNION ALL SELECT name, artists[1], track_id, NULL FROM $decode_playlist_pages
        UNION ALL SELECT name, artist, NULL, feature_id FROM song_features
    ) WHERE name IS NOT NULL AND artist IS NOT NULL
), numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY name, artist) AS n,
           [lower(trim(name, ' ')), lower(trim(artist, ' '))] AS form
    FROM mentions
), links AS MATERIALIZED (
    SELECT a.n, b.n AS other FROM numbered AS a JOIN numbered AS b USING (form)
    UNION
    SELECT a.n, b.n FROM numbered AS a JOIN numbered AS b USING (id) WHERE id <> ''
), reached AS (
    SELECT n, other FROM links
    UNION
    SELECT reached.n, links.other FROM reached JOIN links ON links.n = reached.other
), spellings AS (
    SELECT n, name, artist, max(feature_id) AS feature_id FROM numbered GROUP BY ALL
)
SELECT own.name, own.artist, arg_min(kin.name, kin.n) AS song_name, arg_min(kin.artist, kin.n) AS song_artist,
       count(*) AS spellings, max(kin.feature_id) AS feature_id
FROM reached JOIN spellings AS own ON own.n = reached.n JOIN spellings AS kin ON kin.n = reached.other
GROUP BY ALL
