WITH landings AS (
    SELECT source, region, fetch_date, count(*) AS deliveries, count(DISTINCT snapshot_id) AS versions
    FROM chart_snapshots
    GROUP BY ALL
)
SELECT source, region, fetch_date, snapshot_id, fetched_at, coalesce(len(tracks), 0)::INT AS tracks_held,
       make_timestamp(epoch_us(fetched_at))::DATE > fetch_date AS is_late,
       versions - 1 AS superseded, deliveries - versions AS redelivered
FROM $newest_charts JOIN landings USING (source, region, fetch_date)
