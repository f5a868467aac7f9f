-- Click rows as eleven text fields with the URL split into its parts.
SELECT access_date, access_time, host_ip, cs_method, customer_ip,
       CASE WHEN regexp_matches(url, '^[^/]*//([^/?#]*)')
            THEN regexp_replace(regexp_replace(regexp_extract(url, '^[^/]*//([^/?#]*)', 1), '^www\.', ''), '\.com$', '') END AS domain,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)', 1) END AS product_type,
       CAST(time_spent AS VARCHAR) AS time_spent, redirected_from, device_type
FROM webclicks
