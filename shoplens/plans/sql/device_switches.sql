-- Messages whose user's previous one came from another device at most ten minutes before.
WITH parsed AS (
  SELECT msg_id, arrival_ts, NULLIF(trim(f[5], ' '), '') AS customer_ip, NULLIF(trim(f[6], ' '), '') AS url,
         lower(NULLIF(trim(f[9], ' '), '')) AS device
  FROM (SELECT msg_id, arrival_ts, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f
        FROM click_stream WHERE NOT regexp_full_match(value, '[ \r]*'))
), preceded AS (
  SELECT *, lag(arrival_ts) OVER near AS before_ts, lag(device) OVER near AS from_device
  FROM parsed WHERE customer_ip IS NOT NULL AND device <> 'unknown'
  WINDOW near AS (PARTITION BY customer_ip ORDER BY arrival_ts, msg_id)
)
SELECT msg_id, customer_ip, from_device, device AS to_device, arrival_ts AS switched_at
FROM preceded WHERE from_device <> device AND arrival_ts <= before_ts + INTERVAL 10 MINUTE
