-- The user with the largest total time; ties by user text.
SELECT customer_ip, max_time FROM (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
         CAST(sum(time_spent) AS BIGINT) AS max_time
  FROM webclicks
  WHERE NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
  GROUP BY 1
) ORDER BY max_time DESC NULLS LAST, customer_ip ASC LIMIT 1
