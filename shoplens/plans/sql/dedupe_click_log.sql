-- Exact repeated click rows collapsed with their count.
SELECT access_date, access_time, host_ip, cs_method, customer_ip, url, time_spent,
       redirected_from, device_type, count(*) AS copies
FROM webclicks
GROUP BY ALL
