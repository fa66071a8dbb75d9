WITH cohorts AS (
    SELECT city, is_rainy, count(*) AS n, avg(avg_valence) AS mean, var_samp(avg_valence) AS spread,
           min(avg_valence) < max(avg_valence) AS varies
    FROM $history_without_nan
    WHERE avg_valence IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
), cities AS (
    SELECT city, r.n AS n_rainy, d.n AS n_dry, r.mean AS valence_rainy, d.mean AS valence_dry,
           r.n + d.n - 2 AS freedom,
           (r.mean - d.mean)
           / sqrt(((r.n - 1) * r.spread + (d.n - 1) * d.spread) / freedom * (1 / r.n + 1 / d.n)) AS t
    FROM cohorts r JOIN cohorts d USING (city)
    WHERE r.is_rainy AND NOT d.is_rainy AND (r.varies OR d.varies)
), ranked AS (
    SELECT *, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS j
    FROM (SELECT * EXCLUDE (freedom, t), $student_t_p_value AS p_value FROM cities)
)
SELECT * EXCLUDE (m, j), min(p_value * m / j) OVER (ORDER BY j DESC) AS q_value FROM ranked
