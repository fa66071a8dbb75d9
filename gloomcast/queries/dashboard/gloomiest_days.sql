SELECT date, city, avg_valence, is_rainy, clouds_avg, depression_index, mood_category
FROM $scored_history
ORDER BY depression_index DESC, city, date
LIMIT 10
