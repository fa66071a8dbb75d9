SELECT city, response_id, to_timestamp(b.dt) AS observed_at, b.main.temp AS temp,
       b.main.humidity AS humidity, b.clouds."all" AS clouds, coalesce(b.rain."1h", 0) AS rain_1h,
       b.weather[1].id AS condition
FROM $current_bodies
WHERE b.dt IS NOT NULL AND b.main.temp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY b.dt DESC, response_id DESC) = 1
