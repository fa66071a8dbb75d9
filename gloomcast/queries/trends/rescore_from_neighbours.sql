WITH days AS $history_without_nan,
needy AS (SELECT * FROM days WHERE avg_valence IS NOT NULL AND clouds_avg + humidity_avg IS NULL),
nearest AS (
    SELECT n.city, n.date, d.city AS donor_city, d.clouds_avg AS clouds, d.humidity_avg AS humidity,
           2 * 6371 * asin(sqrt(least(greatest(pow(sin(radians(d.lat - n.lat) / 2), 2)
               + cos(radians(n.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - n.lon) / 2), 2), 0), 1)
           )) AS distance_km
    FROM needy AS n JOIN days AS d USING (date)
    WHERE d.clouds_avg + d.humidity_avg IS NOT NULL AND round(distance_km, 6) <= 200
      AND greatest(abs(n.lat), abs(d.lat)) <= 90 AND greatest(abs(n.lon), abs(d.lon)) <= 180
    QUALIFY row_number() OVER (PARTITION BY n.city, n.date ORDER BY round(distance_km, 6), d.city) = 1
), filled AS (
    SELECT city, date, donor_city, distance_km, coalesce(clouds_avg, clouds) AS clouds_avg,
           coalesce(humidity_avg, humidity) AS humidity_avg, avg_valence, is_rainy
    FROM needy LEFT JOIN nearest USING (city, date)
)
SELECT * EXCLUDE (avg_valence, is_rainy),
       (1 - avg_valence) * (1 + if(is_rainy, 3e-1, 0) + clouds_avg / 100 * 2e-1 + humidity_avg / 100 * 1e-1)
           AS depression_index
FROM filled
