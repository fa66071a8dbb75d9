-- Each forecast response once, with its slots if it is valid JSON, and whether all are complete.
SELECT *, len(list_filter(slots, lambda s:
    s.dt IS NULL OR s.main.temp IS NULL OR s.main.humidity IS NULL OR s.clouds."all" IS NULL
    OR s.wind.speed IS NULL OR s.weather[1].id IS NULL)) = 0 AS complete
FROM (
    SELECT *, from_json(
        CASE WHEN json_valid(payload) THEN payload END,
        '{"list": [{"dt": "BIGINT", "main": {"temp": "DOUBLE", "humidity": "DOUBLE"},
                    "clouds": {"all": "DOUBLE"}, "wind": {"speed": "DOUBLE"},
                    "rain": {"3h": "DOUBLE"}, "weather": [{"id": "INTEGER"}]}]}'
    ).list AS slots
    FROM (SELECT DISTINCT * FROM weather_responses WHERE endpoint = 'forecast')
)
