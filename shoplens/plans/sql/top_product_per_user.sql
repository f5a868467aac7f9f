-- Each user's most clicked product, ties to the smallest product.
SELECT customer_ip, product, n_clicks FROM (
  SELECT customer_ip, product, n_clicks,
         row_number() OVER (PARTITION BY customer_ip ORDER BY n_clicks DESC, product) AS rn
  FROM (
    SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip,
           CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
                THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
           count(*) AS n_clicks
    FROM webclicks GROUP BY 1, 2
  ) WHERE customer_ip IS NOT NULL AND product IS NOT NULL
) WHERE rn = 1
