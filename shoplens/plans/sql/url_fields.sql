-- Domain, product and product type of each distinct URL.
SELECT url,
       CASE WHEN regexp_matches(url, '^[^/]*//([^/?#]*)')
            THEN regexp_replace(regexp_replace(regexp_extract(url, '^[^/]*//([^/?#]*)', 1), '^www\.', ''), '\.com$', '') END AS domain,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
       CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)')
            THEN regexp_extract(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)', 1) END AS product_type
FROM (SELECT DISTINCT url FROM webclicks WHERE url IS NOT NULL)
