-- Lookup rows with an IP per country, repeats included.
SELECT NULLIF(trim(country, ' ' || chr(13)), '') AS country,
       count(NULLIF(trim(ip, ' ' || chr(13)), '')) AS n_users
FROM ip_lookup GROUP BY 1
