WITH lists AS (
    SELECT week_start, unnest(map_entries(payload::JSON::MAP(VARCHAR, VARCHAR[][]))) AS list
    FROM chart_catalogs
    WHERE json_valid(payload)
)
SELECT week_start, list.key AS country, (n - 1)::INT AS pos, pair[1] AS name, pair[2] AS artist
FROM lists, unnest(list.value) WITH ORDINALITY AS u(pair, n)
