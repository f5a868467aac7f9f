-- Lookup rows with every field trimmed of spaces and carriage returns.
SELECT NULLIF(trim(ip, ' ' || chr(13)), '') AS ip,
       NULLIF(trim(country, ' ' || chr(13)), '') AS country,
       NULLIF(trim(state, ' ' || chr(13)), '') AS state,
       NULLIF(trim(city, ' ' || chr(13)), '') AS city,
       NULLIF(trim(approx_lat, ' ' || chr(13)), '') AS approx_lat,
       NULLIF(trim(approx_lng, ' ' || chr(13)), '') AS approx_lng
FROM ip_lookup
