-- All rows of the log, and each message of the feed that is neither blank nor a retry.
WITH fresh AS (
  SELECT msg_id, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM (
    SELECT msg_id, value, arrival_ts - lag(arrival_ts) OVER (PARTITION BY topic, value ORDER BY arrival_ts NULLS FIRST, msg_id) AS passed
    FROM click_stream WHERE NOT regexp_full_match(value, '[ \r]*')
  ) WHERE passed IS NULL OR passed > INTERVAL 5 SECOND
), clicks AS (
  SELECT access_date, access_time, host_ip, cs_method, customer_ip, url, time_spent, redirected_from, device_type,
         CAST(NULL AS BIGINT) AS msg_id
  FROM webclicks
  UNION ALL
  SELECT NULLIF(trim(f[1], ' '), ''), NULLIF(trim(f[2], ' '), ''), NULLIF(trim(f[3], ' '), ''), NULLIF(trim(f[4], ' '), ''),
         NULLIF(trim(f[5], ' '), ''), NULLIF(trim(f[6], ' '), ''),
         CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7], ' ') AS INTEGER) END,
         NULLIF(trim(f[8], ' '), ''), NULLIF(trim(f[9], ' '), ''), msg_id
  FROM fresh
)
SELECT *, CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(access_date, '%Y-%m-%d') AS DATE) END AS event_date
FROM clicks
