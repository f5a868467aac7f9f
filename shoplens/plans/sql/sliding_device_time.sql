-- Time per device in 60 s windows every 30 s.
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
), w AS (
  SELECT CAST(floor(epoch(event_ts) / 30) * 30 AS BIGINT) - 30 * k AS ws, device_type, time_spent
  FROM timed, (VALUES (0), (1)) AS ks(k) WHERE event_ts IS NOT NULL
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end,
       device_type, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM w GROUP BY ws, device_type
