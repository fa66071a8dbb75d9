WITH mood AS $region_mood, weather AS $observed_weather
SELECT * FROM $scored_city_days
