-- 64-bit total time per trimmed user.
SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
       CAST(sum(time_spent) AS BIGINT) AS total_time
FROM webclicks
WHERE NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
GROUP BY 1
