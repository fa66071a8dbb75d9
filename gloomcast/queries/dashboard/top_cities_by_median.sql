WITH places AS (
    SELECT city, row_number() OVER (ORDER BY round(median(depression_index), 9) DESC, city) AS place
    FROM $scored_history
    GROUP BY city
)
SELECT least(place, 6)::INT AS rank, if(place > 5, 'Other', city) AS bucket, place > 5 AS is_other,
       median(depression_index) AS median_index, count(*) AS row_count
FROM $scored_history JOIN places USING (city)
GROUP BY ALL
