SELECT *, false AS backfilled FROM $history_without_nan
UNION ALL
SELECT *, true FROM $city_day_index
WHERE source = 'spotify' AND date NOT IN (SELECT date FROM mood_history)
