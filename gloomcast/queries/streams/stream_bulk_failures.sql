SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS responses, count(*) - count(items) AS unreadable,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       coalesce(sum(len([i FOR i IN items IF i.index.error IS NOT NULL])), 0)::BIGINT AS failed,
       failed / nullif(item_count, 0) AS failure_rate
FROM $bulk_bodies
GROUP BY 1
