SELECT response_id, (n - 1)::INT AS pos, city, fetch_date,
       to_timestamp(s.dt) AS slot_time, make_timestamp(s.dt * 1000000)::DATE AS slot_date,
       s.main.temp AS temp, s.main.humidity AS humidity, s.clouds."all" AS clouds,
       s.wind.speed AS wind_speed, coalesce(s.rain."3h", 0) AS rain_3h, s.weather[1].id AS condition
FROM $forecast_bodies, unnest(slots) WITH ORDINALITY AS u(s, n)
