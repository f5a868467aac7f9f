-- One timestamp per distinct (access_date, access_time) pair.
SELECT access_date, access_time,
       CASE WHEN regexp_full_match(access_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND regexp_full_match(access_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(access_date || ' ' || access_time, '%Y-%m-%d %H:%M:%S') END AS event_ts
FROM (SELECT DISTINCT access_date, access_time FROM webclicks)
