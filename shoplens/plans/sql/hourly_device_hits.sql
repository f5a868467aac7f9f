-- Hits and time per device in each UTC hour with a valid click time.
SELECT date_trunc('hour', ts) AS hour_start, device_type,
       count(*) AS n_hits, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM (
  SELECT CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         NULLIF(trim(device_type, ' '), '') AS device_type, time_spent
  FROM webclicks
) WHERE ts IS NOT NULL GROUP BY 1, 2
