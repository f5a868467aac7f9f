-- Users by the day of their first click and each day they clicked on.
WITH active AS (
  SELECT DISTINCT NULLIF(trim(customer_ip, ' '), '') AS u,
         CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(access_date AS DATE) END AS day
  FROM webclicks
), placed AS (
  SELECT u, day, min(day) OVER (PARTITION BY u) AS first_day FROM active WHERE u IS NOT NULL AND day IS NOT NULL
)
SELECT first_day, day, count(*) AS n_users,
       count(*) / (SELECT count(DISTINCT u) FROM placed q WHERE q.first_day = placed.first_day) AS share
FROM placed GROUP BY first_day, day
