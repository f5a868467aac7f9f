-- Clicks and time per trimmed device type and referrer.
SELECT NULLIF(trim(device_type, ' '), '') AS device_type,
       NULLIF(trim(redirected_from, ' '), '') AS redirected_from,
       count(*) AS n_clicks, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM webclicks GROUP BY 1, 2
