-- Each click joins the latest lookup version that started at or before it.
WITH versions AS (
  SELECT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip, NULLIF(trim(country, ' ' || chr(13)), '') AS country,
         min(NULLIF(trim(state, ' ' || chr(13)), '')) AS state, TIMESTAMP '0001-01-01' AS since
  FROM ip_lookup GROUP BY 1, 2
  UNION ALL
  SELECT ip, country, state, since FROM (
    SELECT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip, NULLIF(trim(country, ' ' || chr(13)), '') AS country,
           NULLIF(trim(state, ' ' || chr(13)), '') AS state, CAST(loaded_at AS TIMESTAMP) AS since, change_id
    FROM ip_lookup_loads WHERE loaded_at IS NOT NULL
  ) QUALIFY row_number() OVER (PARTITION BY ip, country, since ORDER BY change_id DESC NULLS LAST, state DESC NULLS LAST) = 1
), clicks AS (
  SELECT row_number() OVER () AS id, NULLIF(trim(customer_ip, ' ' || chr(13)), '') AS ip, time_spent,
         CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM webclicks
), placed AS (
  SELECT c.id, v.country, v.state, c.time_spent
  FROM clicks c JOIN versions v ON c.ip = v.ip AND v.since <= c.ts
  WHERE v.country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.id, v.country ORDER BY v.since DESC) = 1
)
SELECT country, state, count(*) AS n_clicks, CAST(sum(time_spent) AS BIGINT) AS total_time
FROM placed GROUP BY country, state
