-- Click rows with the two partition columns last; empty values read as null.
SELECT access_date, access_time, host_ip, cs_method, customer_ip, url, time_spent,
       NULLIF(device_type, '') AS device_type, NULLIF(redirected_from, '') AS redirected_from
FROM webclicks
