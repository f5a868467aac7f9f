-- Pairs of products with common users, and the lift over independent clicks.
WITH bought AS (
  SELECT DISTINCT trim(customer_ip, ' ') AS u, regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) AS p
  FROM webclicks
  WHERE trim(customer_ip, ' ') <> '' AND regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
), single AS (SELECT p, count(*) AS n FROM bought GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_users,
       count(*)::DOUBLE * (SELECT count(DISTINCT u) FROM bought) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.u = b.u AND a.p < b.p
JOIN single x ON x.p = a.p JOIN single y ON y.p = b.p
GROUP BY a.p, b.p
