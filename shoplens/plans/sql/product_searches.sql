-- Clicks whose first query parameter is 'eyewear'.
SELECT 'eyewear' AS product, count(*) AS n_searches
FROM webclicks
WHERE regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
  AND regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) = 'eyewear'
HAVING count(*) > 0
