WITH versions AS (
    SELECT *, false AS is_new FROM $history_without_nan
    UNION ALL
    SELECT *, true FROM $city_day_index WHERE source = 'lastfm'
)
SELECT city || '_' || date AS doc_id, city, date, source, is_rainy,
       avg_valence::FLOAT AS avg_valence, track_count::INT AS track_count,
       depression_index::FLOAT AS depression_index, mood_category,
       CASE WHEN count(*) OVER (PARTITION BY city, date) = 2 THEN 'updated'
            WHEN is_new THEN 'inserted' ELSE 'kept' END AS change
FROM versions
QUALIFY is_new = bool_or(is_new) OVER (PARTITION BY city, date)
