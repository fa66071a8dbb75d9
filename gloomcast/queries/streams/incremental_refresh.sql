SELECT * FROM $city_day_index
