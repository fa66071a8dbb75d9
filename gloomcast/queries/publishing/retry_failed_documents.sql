WITH last_attempts AS (
    SELECT i.index._id AS doc_id, count(*) OVER (PARTITION BY doc_id) AS attempts,
           i.index.status AS status, i.index.error AS problem
    FROM $bulk_bodies, unnest(items) WITH ORDINALITY AS u(i, n)
    WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY response_id DESC, n DESC) = 1
)
SELECT doc_id, attempts, status, problem.type AS error_type, city, date, depression_index
FROM last_attempts LEFT JOIN $history_without_nan ON doc_id = city || '_' || date
WHERE problem IS NOT NULL
