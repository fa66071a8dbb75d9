SELECT date, row_number() OVER (PARTITION BY date ORDER BY depression_index DESC, city)::INT AS rank,
       city, avg_valence, is_rainy, clouds_avg, depression_index, mood_category
FROM $scored_history
QUALIFY rank <= 10
