WITH bucketed AS $ten_gloomiest_buckets, grid AS (
    SELECT *, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY)
                      FROM bucketed))::DATE AS date
    FROM (SELECT DISTINCT rank, bucket, is_other FROM bucketed)
)
SELECT rank, date, bucket, is_other, avg(depression_index) AS mean_index, count(city) AS row_count
FROM grid LEFT JOIN bucketed USING (rank, date, bucket, is_other)
GROUP BY ALL
