SELECT max(depression_index) AS highest, min(depression_index) AS lowest, count(*) AS row_count
FROM $scored_history
