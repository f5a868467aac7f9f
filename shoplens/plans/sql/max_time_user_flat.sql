-- The user with the largest double total over flat lines.
WITH s AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^\(', ''), '\)$', ''), ',') AS f
  FROM flat_click_lines
), flat AS (
  SELECT NULLIF(trim(f[1], ' '), '') AS access_date,
         NULLIF(trim(f[2], ' '), '') AS access_time,
         NULLIF(trim(f[3], ' '), '') AS host_ip,
         NULLIF(trim(f[4], ' '), '') AS cs_method,
         NULLIF(trim(f[5], ' '), '') AS customer_ip,
         NULLIF(trim(f[6], ' '), '') AS domain,
         NULLIF(trim(f[7], ' '), '') AS product,
         NULLIF(trim(f[8], ' '), '') AS product_type,
         NULLIF(trim(f[9], ' '), '') AS time_spent,
         NULLIF(trim(f[10], ' '), '') AS redirected_from,
         NULLIF(trim(f[11], ' '), '') AS device_type
  FROM s WHERE len(f) = 11
), t AS (
  SELECT customer_ip,
         CASE WHEN regexp_full_match(time_spent, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(time_spent AS DOUBLE))
              THEN TRY_CAST(time_spent AS DOUBLE) END AS v
  FROM flat WHERE customer_ip IS NOT NULL
)
SELECT customer_ip, sum(v) AS max_time
FROM t GROUP BY customer_ip
ORDER BY max_time DESC NULLS LAST, customer_ip LIMIT 1
