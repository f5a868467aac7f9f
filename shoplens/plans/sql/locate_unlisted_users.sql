-- Each unlisted user against every listed address: the most shared leading bits, then the countries that share them.
WITH place AS (
  SELECT DISTINCT ip, country,
         split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536
         + split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT AS a
  FROM (SELECT NULLIF(trim(ip, chr(13) || ' '), '') AS ip, NULLIF(trim(country, chr(13) || ' '), '') AS country FROM ip_lookup)
  WHERE country IS NOT NULL
    AND regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
), users AS (
  SELECT DISTINCT ip,
         split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536
         + split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT AS a
  FROM (SELECT NULLIF(trim(customer_ip, chr(13) || ' '), '') AS ip FROM webclicks)
  WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
    AND ip NOT IN (SELECT ip FROM place)
), shared AS (
  SELECT users.ip, country, 32 - length(ltrim(bin(xor(users.a, place.a)), '0')) AS n
  FROM users LEFT JOIN place ON true
), best AS (SELECT ip, max(n) AS n FROM shared GROUP BY ip)
SELECT best.ip AS customer_ip,
       CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS country,
       CAST(best.n AS INTEGER) AS prefix_length
FROM best LEFT JOIN shared ON shared.ip = best.ip AND shared.n = best.n
GROUP BY best.ip, best.n
