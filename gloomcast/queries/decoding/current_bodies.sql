-- Each current-weather response once, with its body if it is valid JSON, and whether it is complete.
SELECT *,
    b.dt IS NOT NULL AND b.main.temp IS NOT NULL AND b.main.feels_like IS NOT NULL
    AND b.main.pressure IS NOT NULL AND b.main.humidity IS NOT NULL AND b.wind.speed IS NOT NULL
    AND b.clouds."all" IS NOT NULL AND b.weather IS NOT NULL AS complete
FROM (
    SELECT *, from_json(
        CASE WHEN json_valid(payload) THEN payload END,
        '{"dt": "BIGINT", "timezone": "INTEGER",
          "main": {"temp": "DOUBLE", "feels_like": "DOUBLE", "pressure": "DOUBLE", "humidity": "DOUBLE"},
          "wind": {"speed": "DOUBLE", "deg": "DOUBLE"}, "clouds": {"all": "DOUBLE"},
          "weather": [{"id": "INTEGER"}], "rain": {"1h": "DOUBLE"}}'
    ) AS b
    FROM (SELECT DISTINCT * FROM weather_responses WHERE endpoint = 'current')
)
