-- The two-sided p-value for the enclosing row's `t` and whole `freedom`, by the finite series of
-- Abramowitz and Stegun, 26.7.3 and 26.7.4. Values below 1e-9 are 0.
SELECT if(p < 1e-9, 0, p)
FROM (
    SELECT 1 - CASE
        WHEN freedom % 2 = 0 THEN sin(angle) * list_sum([
            exp(lgamma(j + 0.5) - lgamma(j + 1) - lgamma(0.5)) * pow(cos(angle), 2 * j)
            FOR j IN range(freedom // 2)])
        ELSE 2 / pi() * (angle + sin(angle) * coalesce(list_sum([
            exp(lgamma(j + 1) + lgamma(1.5) - lgamma(j + 1.5)) * pow(cos(angle), 2 * j + 1)
            FOR j IN range(freedom // 2)]), 0))
        END AS p
    FROM (SELECT atan(abs(t) / sqrt(greatest(freedom, 1))) AS angle)
)
