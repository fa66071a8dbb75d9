SELECT 'stored' AS origin, * FROM $history_without_nan
UNION ALL BY NAME
SELECT 'computed' AS origin, * FROM $city_day_index
