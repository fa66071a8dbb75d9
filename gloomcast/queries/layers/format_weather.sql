SELECT city, country, region, lat, lon, fetch_date, (n - 1)::INT AS pos, d.date AS weather_date,
       d.temp_avg, d.temp_min, d.temp_max, d.humidity_avg, d.clouds_avg, d.wind_speed_avg,
       d.total_rain_3h, d.is_rainy
FROM $newest_weather, unnest(forecast_daily) WITH ORDINALITY AS u(d, n)
