-- Typed click rows of every non-blank line, malformed lines included.
WITH s AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f
  FROM click_stream
  WHERE NOT regexp_full_match(value, '[ \r]*')
)
SELECT NULLIF(trim(f[1], ' '), '') AS access_date,
       NULLIF(trim(f[2], ' '), '') AS access_time,
       NULLIF(trim(f[3], ' '), '') AS host_ip,
       NULLIF(trim(f[4], ' '), '') AS cs_method,
       NULLIF(trim(f[5], ' '), '') AS customer_ip,
       NULLIF(trim(f[6], ' '), '') AS url,
       CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS time_spent,
       NULLIF(trim(f[8], ' '), '') AS redirected_from,
       NULLIF(trim(f[9], ' '), '') AS device_type
FROM s
