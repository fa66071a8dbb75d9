WITH points AS (
    SELECT city, date, lat, lon, depression_index,
           greatest(min(depression_index) OVER (),
                    avg(depression_index) OVER () - 3 * stddev_pop(depression_index) OVER ()) AS scale_low,
           least(max(depression_index) OVER (),
                 avg(depression_index) OVER () + 3 * stddev_pop(depression_index) OVER ()) AS scale_high
    FROM $scored_history
    WHERE lon BETWEEN -90 AND 180 AND lat BETWEEN -66.51326 AND 66.51326
)
SELECT *, CASE WHEN scale_high > scale_low
               THEN least(greatest((depression_index - scale_low) / (scale_high - scale_low), 0), 1)
          END AS colour
FROM points
