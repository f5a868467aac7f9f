-- Product clicks whose user sends nothing in the next half hour, if that time has passed.
WITH parsed AS (
  SELECT msg_id, arrival_ts, NULLIF(trim(f[5], ' '), '') AS customer_ip, NULLIF(trim(f[6], ' '), '') AS url,
         lower(NULLIF(trim(f[9], ' '), '')) AS device
  FROM (SELECT msg_id, arrival_ts, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f
        FROM click_stream WHERE NOT regexp_full_match(value, '[ \r]*'))
), followed AS (
  SELECT *, lead(arrival_ts) OVER (PARTITION BY customer_ip ORDER BY arrival_ts, msg_id) AS next_ts
  FROM parsed WHERE customer_ip IS NOT NULL
)
SELECT msg_id, customer_ip, regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) AS product, arrival_ts AS searched_at
FROM followed
WHERE regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
  AND (next_ts IS NULL OR next_ts > arrival_ts + INTERVAL 30 MINUTE)
  AND (SELECT max(arrival_ts) FROM click_stream) > arrival_ts + INTERVAL 30 MINUTE
