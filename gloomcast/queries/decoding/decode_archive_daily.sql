WITH days AS (
    SELECT response_id, fetch_date + (n - 1)::INT AS date, city,
           [d.temperature_2m_mean[n], d.temperature_2m_min[n], d.temperature_2m_max[n],
            d.relative_humidity_2m_mean[n], d.cloud_cover_mean[n], d.wind_speed_10m_mean[n],
            d.precipitation_sum[n]] AS v
    FROM $archive_bodies, unnest(range(1, days + 1)) AS u(n)
)
SELECT response_id, date, city,
       coalesce(v[1], 15) AS temp_avg, coalesce(v[2], 10) AS temp_min, coalesce(v[3], 20) AS temp_max,
       coalesce(v[4], 50) AS humidity_avg, coalesce(v[5], 30) AS clouds_avg,
       coalesce(v[6] / 3.6, 5) AS wind_speed_avg, coalesce(v[7], 0) AS total_rain_3h,
       coalesce(v[7], 0) > 0.5 AS is_rainy, (7 - list_count(v))::INT AS defaults_used
FROM days
