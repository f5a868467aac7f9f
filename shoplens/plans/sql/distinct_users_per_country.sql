-- Distinct IPs per country.
SELECT NULLIF(trim(country, ' ' || chr(13)), '') AS country,
       count(DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '')) AS n_users
FROM ip_lookup GROUP BY 1
