-- Distinct users with a click on 'eyewear'.
SELECT 'eyewear' AS product, count(DISTINCT NULLIF(trim(customer_ip, ' '), '')) AS n_users
FROM webclicks
WHERE regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
  AND regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) = 'eyewear'
  AND NULLIF(trim(customer_ip, ' '), '') IS NOT NULL
HAVING count(*) > 0
