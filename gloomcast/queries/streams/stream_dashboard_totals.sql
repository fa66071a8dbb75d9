SELECT date, mood_category, count(*) AS row_count, count(*) FILTER (is_rainy) AS rainy_count,
       avg(depression_index) AS mean_index, max(depression_index) AS highest, min(depression_index) AS lowest
FROM $scored_history
WHERE mood_category IS NOT NULL
GROUP BY ALL
