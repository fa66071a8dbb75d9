WITH days AS (
    SELECT fetch_date, count(*) AS responses, count(*) - count(items) AS unreadable,
           flatten(list(coalesce(items, []) ORDER BY response_id)) AS items
    FROM $bulk_bodies
    GROUP BY fetch_date
)
SELECT fetch_date, responses, unreadable, len(items) AS item_count, len(failures) AS failed,
       [f._id FOR f IN failures[1:3]] AS first_failed_ids,
       [f.error.type FOR f IN failures[1:3]] AS first_error_types
FROM (SELECT *, [i.index FOR i IN items IF i.index.error IS NOT NULL] AS failures FROM days)
