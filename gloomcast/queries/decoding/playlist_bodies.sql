-- Each playlist response once, with its body if it is valid JSON.
SELECT *, from_json(
    CASE WHEN json_valid(payload) THEN payload END,
    '{"next": "VARCHAR",
      "items": [{"track": {"id": "VARCHAR", "name": "VARCHAR", "artists": [{"name": "VARCHAR"}]}}]}'
) AS body
FROM (SELECT DISTINCT * FROM playlist_pages)
