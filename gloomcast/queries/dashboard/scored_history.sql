-- The history's rows that have an index, with NaN as null.
SELECT * FROM $history_without_nan WHERE depression_index IS NOT NULL
