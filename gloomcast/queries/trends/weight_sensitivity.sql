WITH scenarios (scenario, a, b, c) AS (
    VALUES ('no_rain', 0e0, 2e-1, 1e-1), ('no_clouds', 3e-1, 0e0, 1e-1),
           ('no_humidity', 3e-1, 2e-1, 0e0), ('music_only', 0e0, 0e0, 0e0)
), rescored AS (
    SELECT scenario, mood_category,
           round((1 - avg_valence)
                 * (1 + if(is_rainy, a, 0) + clouds_avg / 100 * b + humidity_avg / 100 * c), 9) AS score
    FROM $history_without_nan, scenarios
)
SELECT scenario, mood_category,
       CASE WHEN score <= 3e-1 THEN 'Happy & Sunny'
            WHEN score <= 6e-1 THEN 'Slightly Melancholic'
            WHEN score <= 9e-1 THEN 'Moderately Sad'
            WHEN score <= 12e-1 THEN 'Quite Depressed'
            ELSE 'Deeply Depressed' END AS new_category,
       count(*) AS row_count, avg(score) AS mean_index
FROM rescored
WHERE score IS NOT NULL AND mood_category IS NOT NULL
GROUP BY ALL
