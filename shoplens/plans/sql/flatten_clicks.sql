-- Click rows with the URL replaced by domain, product and product type.
SELECT access_date, access_time, host_ip, cs_method, customer_ip,
       CASE WHEN regexp_matches(url, '^[^/]*//([^/?#]*)')
            THEN regexp_replace(regexp_replace(regexp_extract(url, '^[^/]*//([^/?#]*)', 1), '^www\.', ''), '\.com$', '') END AS domain,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)', 1) END AS product_type,
       time_spent, redirected_from, device_type
FROM webclicks
