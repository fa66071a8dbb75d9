SELECT cell_degrees, floor(lat / cell_degrees)::INT AS cell_y, floor(lon / cell_degrees)::INT AS cell_x,
       count(*) AS city_days, count(DISTINCT city) AS cities,
       avg(depression_index) AS mean_index, max(depression_index) AS max_index
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM $scored_history)
GROUP BY ALL
