WITH windows AS (
    SELECT city, date AS week_end, (count(*) OVER week)::INT AS days_scored,
           avg(depression_index) OVER week AS week_mean,
           avg(depression_index) OVER (PARTITION BY city) AS city_mean
    FROM $scored_history
    WINDOW week AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT * FROM windows
WHERE days_scored >= 4
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(week_mean, 9) DESC, week_end) = 1
