-- Messages per product, without those that repeat a message of the last five seconds.
WITH marked AS (
  SELECT value, arrival_ts - lag(arrival_ts) OVER (PARTITION BY topic, value ORDER BY arrival_ts NULLS FIRST, msg_id) AS passed
  FROM click_stream WHERE NOT regexp_full_match(value, '[ \r]*')
), urls AS (
  SELECT trim(string_split(value, chr(9))[6], ' ' || chr(13)) AS url FROM marked
  WHERE passed IS NULL OR passed > INTERVAL 5 SECOND
)
SELECT regexp_extract(url, '^[^?#]*\?[^&#=]*=([^&#]*)', 1) AS product, count(*) AS n_searches
FROM urls WHERE regexp_matches(url, '^[^?#]*\?[^&#=]*=([^&#]*)') GROUP BY 1
