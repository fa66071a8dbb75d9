SELECT rank, bucket, is_other, avg(depression_index) AS mean_index, avg(temp_avg) AS mean_temp,
       avg(total_rain_3h) AS mean_rain, count(*) AS row_count
FROM $ten_gloomiest_buckets
GROUP BY ALL
