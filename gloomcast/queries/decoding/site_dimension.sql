SELECT city, country, region, lat, lon,
       coalesce(n.country_name, lower(country)) AS country_name,
       n.country_name IS NULL AS name_defaulted
FROM sites LEFT JOIN country_names n USING (country)
