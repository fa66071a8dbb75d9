WITH labels AS (
    SELECT mood_category, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, mood_category) AS place
    FROM $scored_history
    WHERE mood_category IS NOT NULL
    GROUP BY mood_category
)
SELECT least(place, 6)::INT AS rank, if(place > 5, 'Other', mood_category) AS bucket, place > 5 AS is_other,
       sum(n)::BIGINT AS row_count, 100 * sum(n) / (SELECT sum(n) FROM labels) AS percent
FROM labels
GROUP BY 1, 2, 3
