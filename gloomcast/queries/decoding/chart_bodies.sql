-- Each listener-chart response once, with its entries if it is valid JSON.
SELECT *, from_json(
    CASE WHEN json_valid(payload) THEN payload END,
    '{"tracks": {"track": [{"name": "VARCHAR", "listeners": "VARCHAR", "artist": {"name": "VARCHAR"}}]}}'
).tracks.track AS entries
FROM (SELECT DISTINCT * FROM chart_responses)
