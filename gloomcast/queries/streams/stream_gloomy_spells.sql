WITH gloomy AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS spell
    FROM $scored_history
    WHERE depression_index > 9e-1
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       max(depression_index) AS peak_index, avg(depression_index) AS mean_index
FROM gloomy
GROUP BY city, spell
HAVING count(*) >= 3
