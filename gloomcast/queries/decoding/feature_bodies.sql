-- Each feature batch once, with its elements if it is valid JSON.
SELECT *, from_json(
    CASE WHEN json_valid(payload) THEN payload END,
    '{"audio_features": [{
        "id": "VARCHAR", "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INTEGER",
        "loudness": "DOUBLE", "mode": "INTEGER", "speechiness": "DOUBLE", "acousticness": "DOUBLE",
        "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "valence": "DOUBLE", "tempo": "DOUBLE",
        "duration_ms": "BIGINT", "time_signature": "INTEGER"}]}'
).audio_features AS elements
FROM (SELECT DISTINCT * FROM feature_batches)
