-- Clicks, distinct users and total time per product.
SELECT product, count(*) AS n_searches, count(DISTINCT usr) AS n_users,
       CAST(sum(time_spent) AS BIGINT) AS total_time
FROM (
  SELECT CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
         NULLIF(trim(customer_ip, ' '), '') AS usr, time_spent
  FROM webclicks
) WHERE product IS NOT NULL GROUP BY product
