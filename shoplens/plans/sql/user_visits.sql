-- Visits: a user's clicks with at most 30 minutes between neighbours.
WITH timed AS (
  SELECT NULLIF(trim(customer_ip, ' '), '') AS customer_ip, time_spent,
         CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product
  FROM webclicks
), gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY customer_ip ORDER BY ts) AS before
  FROM timed WHERE customer_ip IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_ip ORDER BY ts) AS visit
  FROM gaps
)
SELECT customer_ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_clicks,
       count(DISTINCT product) AS n_products, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM numbered GROUP BY customer_ip, visit
