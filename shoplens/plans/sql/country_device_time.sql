-- Clicks and time per lookup country and trimmed device type.
WITH c AS (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
         NULLIF(trim(device_type, ' '), '') AS device_type, time_spent
  FROM webclicks
), pairs AS (
  SELECT DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
                  NULLIF(trim(country, ' ' || chr(13)), '') AS country
  FROM ip_lookup
)
SELECT p.country, c.device_type, count(*) AS n_clicks, CAST(sum(c.time_spent) AS BIGINT) AS total_time
FROM c JOIN pairs p ON c.customer_ip = p.ip
WHERE p.country IS NOT NULL
GROUP BY p.country, c.device_type
