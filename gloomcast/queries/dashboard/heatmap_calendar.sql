WITH cells AS (
    SELECT city, date_trunc('week', date)::DATE AS week_start, isodow(date) AS weekday, depression_index AS x
    FROM $scored_history
), grid AS (
    SELECT city, unnest((SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)
                         FROM cells))::DATE AS week_start
    FROM (SELECT DISTINCT city FROM cells)
)
SELECT city, week_start,
       max(x) FILTER (weekday = 1) AS mon, max(x) FILTER (weekday = 2) AS tue,
       max(x) FILTER (weekday = 3) AS wed, max(x) FILTER (weekday = 4) AS thu,
       max(x) FILTER (weekday = 5) AS fri, max(x) FILTER (weekday = 6) AS sat,
       max(x) FILTER (weekday = 7) AS sun
FROM grid LEFT JOIN cells USING (city, week_start)
GROUP BY ALL
