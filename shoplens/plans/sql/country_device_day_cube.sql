-- Click by click: subtotals over all countries leave the lookup out.
WITH c AS (
  SELECT row_number() OVER () AS id, NULLIF(trim(customer_ip, chr(13) || ' '), '') AS ip,
         NULLIF(trim(device_type, chr(13) || ' '), '') AS device_type,
         CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(access_date AS DATE) END AS day,
         time_spent
  FROM webclicks
), k AS (
  SELECT DISTINCT NULLIF(trim(ip, chr(13) || ' '), '') AS ip, NULLIF(trim(country, chr(13) || ' '), '') AS country FROM ip_lookup
), located AS (
  SELECT c.*, country FROM c LEFT JOIN (SELECT * FROM k WHERE ip IS NOT NULL AND country IS NOT NULL) k USING (ip)
), flags AS (
  SELECT * FROM (VALUES (false), (true)) a(all_countries), (VALUES (false), (true)) b(all_devices), (VALUES (false), (true)) d(all_days)
)
SELECT CASE WHEN NOT all_countries THEN country END AS country, CASE WHEN NOT all_devices THEN device_type END AS device_type,
       CASE WHEN NOT all_days THEN day END AS day, all_countries, all_devices, all_days,
       count(DISTINCT id) AS n_clicks,
       CAST(sum(time_spent) FILTER (NOT all_countries OR first_row) AS BIGINT) AS total_time
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY country) = 1 AS first_row FROM located) located, flags
GROUP BY 1, 2, 3, 4, 5, 6
