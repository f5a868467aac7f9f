-- Clicks per product and product type.
SELECT product, product_type, count(*) AS n_searches
FROM (
  SELECT CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
         CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)', 1) END AS product_type
  FROM webclicks
) WHERE product IS NOT NULL GROUP BY product, product_type
