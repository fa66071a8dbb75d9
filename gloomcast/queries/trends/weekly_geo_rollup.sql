SELECT CASE WHEN region IS NOT NULL THEN 'region' WHEN country IS NOT NULL THEN 'country'
            ELSE 'world' END AS level,
       coalesce(region, country, 'all') AS place, week_start,
       count(*) AS city_days, count(DISTINCT city) AS cities, avg(depression_index) AS mean_index,
       max(depression_index) AS max_index, avg(is_rainy::INT) AS rainy_share
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM $scored_history)
GROUP BY week_start, GROUPING SETS ((region), (country), ())
