WITH cohorts AS (
    SELECT count(rainy) AS n_rainy, avg(rainy) AS mean_rainy, stddev_samp(rainy) AS std_rainy,
           count(dry) AS n_dry, avg(dry) AS mean_dry, stddev_samp(dry) AS std_dry
    FROM (
        SELECT CASE WHEN is_rainy THEN depression_index END AS rainy,
               CASE WHEN NOT is_rainy THEN depression_index END AS dry
        FROM $scored_history
    )
), tested AS (
    SELECT *, mean_rainy / nullif(mean_dry, 0) AS ratio, n_rainy + n_dry - 2 AS freedom,
           coalesce((n_rainy - 1) * std_rainy ^ 2, 0) + coalesce((n_dry - 1) * std_dry ^ 2, 0) AS squares,
           (mean_rainy - mean_dry) / sqrt(nullif(squares, 0) / freedom * (1 / n_rainy + 1 / n_dry)) AS t
    FROM cohorts
)
SELECT * EXCLUDE (freedom, squares), $student_t_p_value AS p_value FROM tested
