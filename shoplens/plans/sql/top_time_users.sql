-- The ten users with the most total time, numbered.
SELECT CAST(row_number() OVER (ORDER BY total_time DESC, customer_ip) AS INTEGER) AS rank_no,
       customer_ip, total_time
FROM (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
         CAST(sum(time_spent) AS BIGINT) AS total_time
  FROM webclicks
  WHERE NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
  GROUP BY 1
  HAVING sum(time_spent) IS NOT NULL
) ORDER BY total_time DESC, customer_ip LIMIT 10
