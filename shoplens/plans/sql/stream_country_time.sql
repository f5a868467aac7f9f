-- Clicks and time per lookup country over all messages.
WITH parsed AS (
  SELECT msg_id,
         NULLIF(trim(f[1], ' '), '') AS access_date,
         NULLIF(trim(f[2], ' '), '') AS access_time,
         NULLIF(trim(f[5], ' '), '') AS customer_ip,
         NULLIF(trim(f[6], ' '), '') AS url,
         CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END AS time_spent,
         NULLIF(trim(f[9], ' '), '') AS device_type
  FROM (SELECT msg_id, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f
        FROM click_stream WHERE NOT regexp_full_match(value, '[ \r]*'))
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS event_ts,
         CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product
  FROM parsed
), pairs AS (
  SELECT DISTINCT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
                  NULLIF(trim(country, ' ' || chr(13)), '') AS country
  FROM ip_lookup
)
SELECT p.country, count(*) AS n_clicks, CAST(sum(t.time_spent) AS BIGINT) AS total_time
FROM timed t JOIN pairs p ON t.customer_ip = p.ip
WHERE p.country IS NOT NULL GROUP BY p.country
