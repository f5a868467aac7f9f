-- Clicking users with no lookup row.
SELECT customer_ip, count(*) AS n_clicks, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip, time_spent FROM webclicks
) c
WHERE customer_ip IS NOT NULL
  AND customer_ip NOT IN (SELECT NULLIF(trim(ip, ' ' || chr(13)), '') FROM ip_lookup
                          WHERE NULLIF(trim(ip, ' ' || chr(13)), '') IS NOT NULL)
GROUP BY customer_ip
