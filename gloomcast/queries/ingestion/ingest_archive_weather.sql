SELECT city, country, region, lat, lon, fetch_date + (n - 1)::INT AS date,
       printf('%.1f', coalesce(nullif(d.temperature_2m_mean[n], 0), 15))::DOUBLE AS temp_avg,
       printf('%.1f', coalesce(nullif(d.temperature_2m_min[n], 0), 10))::DOUBLE AS temp_min,
       printf('%.1f', coalesce(nullif(d.temperature_2m_max[n], 0), 20))::DOUBLE AS temp_max,
       coalesce(nullif(d.relative_humidity_2m_mean[n], 0), 50) AS humidity_avg,
       coalesce(nullif(d.cloud_cover_mean[n], 0), 30) AS clouds_avg,
       printf('%.1f', coalesce(nullif(d.wind_speed_10m_mean[n], 0), 5))::DOUBLE AS wind_speed_avg,
       printf('%.1f', coalesce(d.precipitation_sum[n], 0))::DOUBLE AS total_rain_3h,
       coalesce(d.precipitation_sum[n], 0) > 0.5 AS is_rainy
FROM $archive_bodies JOIN sites USING (city), unnest(range(1, days + 1)) AS u(n)
WHERE complete
QUALIFY response_id = max(response_id) OVER (PARTITION BY city, date)
