-- Flat-export tokens of each distinct URL: delimiters to spaces in order, split, trailing empties dropped.
SELECT url,
       CASE WHEN t = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(t, ' ') END AS tokens
FROM (
  SELECT url,
         rtrim(replace(replace(replace(replace(replace(replace(url, '=', ' '), '&', ' '), '//', ' '),
                                                  '/?', ' '), 'www.', ' '), '.com', ' '), ' ') AS t
  FROM (SELECT DISTINCT url FROM webclicks WHERE url IS NOT NULL)
)
