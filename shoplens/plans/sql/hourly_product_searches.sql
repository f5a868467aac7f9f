-- Clicks and distinct users per product in each UTC hour with a valid click time.
SELECT date_trunc('hour', ts) AS hour_start, product,
       count(*) AS n_searches, count(DISTINCT usr) AS n_users
FROM (
  SELECT CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) END AS product,
         NULLIF(trim(customer_ip, ' '), '') AS usr
  FROM webclicks
) WHERE ts IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
