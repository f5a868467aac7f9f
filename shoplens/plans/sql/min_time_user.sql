-- The user with the smallest total time; ties by user text.
SELECT customer_ip, min_time FROM (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
         CAST(sum(time_spent) AS BIGINT) AS min_time
  FROM webclicks
  WHERE NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
  GROUP BY 1
) ORDER BY min_time ASC NULLS LAST, customer_ip ASC LIMIT 1
