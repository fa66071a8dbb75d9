-- Each bulk-load answer once, with its items if it is valid JSON.
SELECT *, from_json(
    CASE WHEN json_valid(payload) THEN payload END,
    '{"items": [{"index": {"_id": "VARCHAR", "status": "INTEGER", "error": {"type": "VARCHAR"}}}]}'
).items AS items
FROM (SELECT DISTINCT * FROM bulk_responses)
