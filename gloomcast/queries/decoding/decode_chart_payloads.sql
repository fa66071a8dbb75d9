SELECT response_id, (n - 1)::INT AS pos, region, country_name, fetch_date,
       e.name AS name, e.artist.name AS artist,
       if(regexp_full_match(e.listeners, '[0-9]{1,18}'), TRY_CAST(e.listeners AS BIGINT), 0) AS listeners
FROM $chart_bodies, unnest(entries) WITH ORDINALITY AS u(e, n)
