-- Click rows whose first query parameter is 'eyewear'.
SELECT * FROM webclicks
WHERE regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)')
  AND regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) = 'eyewear'
