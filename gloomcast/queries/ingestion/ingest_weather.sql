WITH chosen AS (
    SELECT max(response_id) AS response_id FROM $forecast_bodies WHERE complete GROUP BY city, fetch_date
), days AS (
    SELECT city, fetch_date, slot_date AS weather_date,
           avg(temp) AS temp_avg, min(temp) AS temp_min, max(temp) AS temp_max,
           avg(humidity) AS humidity_avg, avg(clouds) AS clouds_avg, avg(wind_speed) AS wind_speed_avg,
           sum(rain_3h) AS total_rain_3h, bool_or(condition < 800) AS is_rainy
    FROM $decode_forecast_slots JOIN chosen USING (response_id)
    GROUP BY ALL
)
SELECT city, country, region, lat, lon, fetch_date, weather_date,
       printf('%.1f', COLUMNS('temp_|_avg|_3h'))::DOUBLE, is_rainy
FROM days JOIN sites USING (city)
