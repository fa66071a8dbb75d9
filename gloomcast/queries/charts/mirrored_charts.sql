SELECT source, fetch_date, region, min(region) OVER same AS first_region,
       count(*) OVER same AS group_size, len(tracks)::INT AS chart_length
FROM $newest_charts
WHERE len(tracks) > 0
WINDOW same AS (PARTITION BY source, fetch_date, [[t.name, t.artists[1]] FOR t IN tracks])
QUALIFY group_size > 1
