WITH winners AS (
    SELECT * FROM $decode_forecast_slots
    WHERE COLUMNS(['slot_time', 'temp', 'humidity', 'clouds', 'wind_speed', 'condition']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, slot_time ORDER BY response_id DESC, pos DESC) = 1
)
SELECT city, slot_date AS weather_date, count(*)::INT AS slots,
       if(abs(avg(temp)) <= 1e-9, 0, avg(temp)) AS temp_avg, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(humidity) AS humidity_avg, avg(clouds) AS clouds_avg, avg(wind_speed) AS wind_speed_avg,
       sum(rain_3h) AS total_rain_3h, bool_or(condition < 800) AS is_rainy
FROM winners
GROUP BY ALL
