-- Pixel values minus the training mean, for every split image.
WITH v AS (
  SELECT image_id, label, pixels,
         regexp_extract(shard, '^(data|test)_batch_([0-9]+)$', 1) AS kind,
         CAST(regexp_extract(shard, '^(data|test)_batch_([0-9]+)$', 2) AS BIGINT) AS k,
         row_in_shard
  FROM image_shards
  WHERE octet_length(pixels) = 3072 AND label BETWEEN 0 AND 9
    AND regexp_full_match(shard, '(data|test)_batch_[0-9]+')
), p AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY k, row_in_shard, image_id) - 1 AS pos
  FROM v
), sizes AS (
  SELECT nd - CAST(ceil(nd / 50) AS BIGINT) AS n_train,
         CAST(ceil(nd / 50) AS BIGINT) AS n_val,
         CAST(ceil(nt / 10) AS BIGINT) AS n_test
  FROM (SELECT count(*) FILTER (WHERE kind = 'data') AS nd,
               count(*) FILTER (WHERE kind = 'test') AS nt FROM v)
), s AS (
  SELECT p.*,
         CASE WHEN kind = 'data' AND pos < n_train THEN 'train'
              WHEN kind = 'data' AND pos < n_train + n_val THEN 'validation'
              WHEN kind = 'test' AND pos < n_test THEN 'test' END AS split
  FROM p, sizes
), train AS (
  SELECT list_transform(range(3072), lambda i: CAST(CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER) AS DOUBLE)) AS b FROM (SELECT hex(pixels) AS h FROM s WHERE split = 'train')
), means AS (
  SELECT CAST(pos AS INTEGER) AS pos, avg(x) AS mean
  FROM (SELECT unnest(range(3072)) AS pos, unnest(b) AS x FROM train)
  GROUP BY pos
), m AS (SELECT list(mean ORDER BY pos) AS m FROM means)
SELECT image_id, split, label,
       list_transform(range(3072), lambda i: CAST(CAST(('0x' || substr(h, 2 * i + 1, 2)) AS INTEGER) AS DOUBLE) - m[i + 1]) AS features
FROM (SELECT image_id, split, label, hex(pixels) AS h FROM s WHERE split IS NOT NULL), m
