-- The newest snapshot of each chart.
SELECT * FROM chart_snapshots
QUALIFY row_number() OVER (PARTITION BY source, region, fetch_date ORDER BY snapshot_id DESC) = 1
