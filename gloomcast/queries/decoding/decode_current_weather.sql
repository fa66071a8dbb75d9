SELECT city, fetch_date, lat, lon, coalesce(b.timezone, 0) AS timezone, b.dt AS dt,
       b.main.temp AS temp, b.main.feels_like AS feels_like, b.main.pressure AS pressure,
       b.main.humidity AS humidity, b.wind.speed AS wind_speed, coalesce(b.wind.deg, 0) AS wind_deg,
       b.clouds."all" AS clouds, coalesce(b.rain."1h", 0) AS rain,
       [w.id FOR w IN b.weather] AS conditions
FROM $current_bodies JOIN sites USING (city)
WHERE complete
QUALIFY response_id = max(response_id) OVER (PARTITION BY city, fetch_date)
