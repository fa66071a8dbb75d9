-- The newest snapshot of each city and fetch date.
SELECT * FROM weather_snapshots
QUALIFY row_number() OVER (PARTITION BY city, fetch_date ORDER BY snapshot_id DESC) = 1
