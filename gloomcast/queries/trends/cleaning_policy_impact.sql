SELECT coalesce(d.mood_category, 'Unscored') AS default_category,
       coalesce(n.mood_category, 'Unscored') AS neutral_category,
       count(*) AS city_days,
       avg(d.depression_index) AS default_index, avg(n.depression_index) AS neutral_index
FROM $city_day_index d JOIN $city_day_index_neutral n USING (source, city, date)
GROUP BY ALL
