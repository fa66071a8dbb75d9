WITH days AS $forecast_days
SELECT f.country, f.lead_days, count(*) AS pairs,
       avg(abs(f.temp_avg - a.temp_avg)) AS temp_mae,
       avg(abs(f.humidity_avg - a.humidity_avg)) AS humidity_mae,
       avg(abs(f.clouds_avg - a.clouds_avg)) AS clouds_mae,
       avg(abs(f.total_rain_3h - a.total_rain_3h)) AS rain_mae,
       avg((f.is_rainy = a.is_rainy)::INT) AS rain_agreement
FROM days f JOIN days a USING (city, weather_date)
WHERE f.lead_days >= 1 AND a.lead_days = 0
GROUP BY ALL
