-- Clicks and distinct users per domain.
SELECT domain, count(*) AS n_clicks, count(DISTINCT usr) AS n_users
FROM (
  SELECT CASE WHEN regexp_matches(url, '^[^/]*//([^/?#]*)')
              THEN regexp_replace(regexp_replace(regexp_extract(url, '^[^/]*//([^/?#]*)', 1), '^www\.', ''), '\.com$', '') END AS domain,
         NULLIF(trim(customer_ip, ' '), '') AS usr
  FROM webclicks
) GROUP BY domain
