-- Clicking users and their total time per lookup country.
WITH totals AS (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
         CAST(sum(time_spent) AS BIGINT) AS total_time
  FROM webclicks
  WHERE NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
  GROUP BY 1
), pairs AS (
  SELECT DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
                  NULLIF(trim(country, ' ' || chr(13)), '') AS country
  FROM ip_lookup
)
SELECT p.country, count(*) AS n_users, CAST(sum(t.total_time) AS BIGINT) AS total_time
FROM totals t JOIN pairs p ON t.customer_ip = p.ip
WHERE p.country IS NOT NULL
GROUP BY p.country
