-- Flat lines with exactly eleven comma-separated fields, parentheses removed.
WITH s AS (
  SELECT string_split(regexp_replace(regexp_replace(line, '^\(', ''), '\)$', ''), ',') AS f
  FROM flat_click_lines
)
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
