WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM $scored_history
)
SELECT date, avg(depression_index) AS mean_index, median(total_rain_3h) AS median_rain,
       count(city) AS row_count
FROM days LEFT JOIN $scored_history USING (date)
GROUP BY date
