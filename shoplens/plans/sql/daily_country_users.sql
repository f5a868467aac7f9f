-- Distinct active users per valid day and lookup country.
WITH active AS (
  SELECT DISTINCT CAST(try_strptime(access_date, '%Y-%m-%d') AS DATE) AS access_date,
         NULLIF(trim(customer_ip, ' '), '') AS customer_ip
  FROM webclicks
  WHERE regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), pairs AS (
  SELECT DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
                  NULLIF(trim(country, ' ' || chr(13)), '') AS country
  FROM ip_lookup
)
SELECT a.access_date, p.country, count(*) AS n_users
FROM active a JOIN pairs p ON a.customer_ip = p.ip
WHERE a.access_date IS NOT NULL AND a.customer_ip IS NOT NULL AND p.country IS NOT NULL
GROUP BY 1, 2
