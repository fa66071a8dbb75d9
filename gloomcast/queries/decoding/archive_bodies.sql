-- Each archive response once, with its daily lists, whether it has the required six, and its length.
SELECT *,
    d.temperature_2m_mean IS NOT NULL AND d.temperature_2m_min IS NOT NULL
    AND d.temperature_2m_max IS NOT NULL AND d.relative_humidity_2m_mean IS NOT NULL
    AND d.cloud_cover_mean IS NOT NULL AND d.wind_speed_10m_mean IS NOT NULL AS complete,
    greatest(len(d.temperature_2m_mean), len(d.temperature_2m_min), len(d.temperature_2m_max),
             len(d.relative_humidity_2m_mean), len(d.cloud_cover_mean), len(d.wind_speed_10m_mean),
             len(d.precipitation_sum)) AS days
FROM (
    SELECT *, from_json(
        CASE WHEN json_valid(payload) THEN payload END,
        '{"daily": {"temperature_2m_mean": ["DOUBLE"], "temperature_2m_min": ["DOUBLE"],
                    "temperature_2m_max": ["DOUBLE"], "relative_humidity_2m_mean": ["DOUBLE"],
                    "cloud_cover_mean": ["DOUBLE"], "wind_speed_10m_mean": ["DOUBLE"],
                    "precipitation_sum": ["DOUBLE"]}}'
    ).daily AS d
    FROM (SELECT DISTINCT * FROM weather_responses WHERE endpoint = 'archive')
)
