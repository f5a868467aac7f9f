-- Each click with the country, state and city of every lookup row of its IP.
SELECT c.access_date, c.access_time, c.host_ip, c.cs_method, c.customer_ip, c.url,
       c.time_spent, c.redirected_from, c.device_type,
       NULLIF(trim(l.country, ' ' || chr(13)), '') AS country,
       NULLIF(trim(l.state, ' ' || chr(13)), '') AS state,
       NULLIF(trim(l.city, ' ' || chr(13)), '') AS city
FROM webclicks c JOIN ip_lookup l
  ON NULLIF(trim(c.customer_ip, ' ' || chr(13)), '') = NULLIF(trim(l.ip, ' ' || chr(13)), '')
