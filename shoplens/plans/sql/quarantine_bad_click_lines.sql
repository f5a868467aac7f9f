-- Malformed messages with the first reason that applies.
WITH s AS (
  SELECT msg_id, value, regexp_replace(value, '\r$', '') AS v FROM click_stream
), r AS (
  SELECT msg_id, value,
         CASE WHEN trim(v, ' ') = '' THEN 'empty'
              WHEN len(string_split(v, chr(9))) <> 9 THEN 'field_count'
              WHEN trim(string_split(v, chr(9))[7], ' ') <> ''
                   AND (NOT regexp_full_match(trim(string_split(v, chr(9))[7], ' '), '[+-]?[0-9]+')
                        OR TRY_CAST(trim(string_split(v, chr(9))[7], ' ') AS INTEGER) IS NULL)
                THEN 'time_spent' END AS reason
  FROM s
)
SELECT msg_id, value, reason FROM r WHERE reason IS NOT NULL
