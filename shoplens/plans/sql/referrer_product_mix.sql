-- Share of each referrer's product clicks going to each product.
WITH p AS (
  SELECT NULLIF(trim(redirected_from, ' '), '') AS redirected_from,
         CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product
  FROM webclicks
), c AS (
  SELECT redirected_from, product, count(*) AS n_clicks FROM p WHERE product IS NOT NULL GROUP BY 1, 2
)
SELECT redirected_from, product, n_clicks,
       n_clicks / sum(n_clicks) OVER (PARTITION BY redirected_from) AS share
FROM c
