-- Lookup IPs under two or more distinct countries.
SELECT ip, count(*) AS n_countries, list_sort(list(country)) AS countries
FROM (
  SELECT DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
                  NULLIF(trim(country, ' ' || chr(13)), '') AS country
  FROM ip_lookup
) WHERE ip IS NOT NULL AND country IS NOT NULL
GROUP BY ip HAVING count(*) >= 2
