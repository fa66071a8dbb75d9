-- The scored rows, each with the bucket of its city: one of the ten highest by mean, or Other.
WITH places AS (
    SELECT city, row_number() OVER (ORDER BY round(avg(depression_index), 9) DESC, city) AS place
    FROM $scored_history
    GROUP BY city
)
SELECT *, least(place, 11)::INT AS rank, if(place > 10, 'Other', city) AS bucket, place > 10 AS is_other
FROM $scored_history JOIN places USING (city)
