WITH kept AS (SELECT * FROM $scored_history WHERE date BETWEEN '2024-02-01' AND '2024-02-29')
SELECT city, date, temp_avg, total_rain_3h, is_rainy, avg_valence, depression_index, mood_category
FROM kept
WHERE city IN (
    SELECT city FROM kept GROUP BY city ORDER BY round(median(depression_index), 9) DESC, city LIMIT 5
)
