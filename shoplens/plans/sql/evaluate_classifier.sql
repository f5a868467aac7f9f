-- Accuracy and losses of the stored network on the validation and test splits.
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
), m AS (SELECT list(mean ORDER BY pos) AS m FROM means), img AS (
  SELECT image_id, split, label, hex(pixels) AS h FROM s WHERE split IS NOT NULL
), x AS (
  SELECT image_id, pos // 1024 AS c, (pos % 1024) // 32 AS i, pos % 32 AS j,
         CAST(CAST(('0x' || substr(h, 2 * pos + 1, 2)) AS INTEGER) AS DOUBLE) - m[pos + 1] AS v
  FROM (SELECT image_id, h, unnest(range(3072)) AS pos FROM img), m
), params AS (
  SELECT DISTINCT ON (name) name, weights FROM model_params WHERE model_id = 'convnet_small_v1'
), w1 AS (
  SELECT k // 75 AS f, (k % 75) // 25 AS c, (k % 25) // 5 AS u, k % 5 AS v, weights[k + 1] AS w
  FROM (SELECT weights, unnest(range(600)) AS k FROM params WHERE name = 'W1')
), b1 AS (
  SELECT k AS f, weights[k + 1] AS b FROM (SELECT weights, unnest(range(8)) AS k FROM params WHERE name = 'b1')
), conv AS (
  SELECT x.image_id, w1.f, x.i - w1.u + 2 AS oi, x.j - w1.v + 2 AS oj, sum(x.v * w1.w) AS z
  FROM x JOIN w1 ON x.c = w1.c
  WHERE x.i - w1.u + 2 BETWEEN 0 AND 31 AND x.j - w1.v + 2 BETWEEN 0 AND 31
  GROUP BY 1, 2, 3, 4
), pool AS (
  SELECT image_id, f, oi // 2 AS pi, oj // 2 AS pj, max(greatest(z + b, 0.0)) AS p
  FROM conv JOIN b1 USING (f) GROUP BY 1, 2, 3, 4
), w2 AS (
  SELECT k // 32 AS idx, k % 32 AS hu, weights[k + 1] AS w
  FROM (SELECT weights, unnest(range(65536)) AS k FROM params WHERE name = 'W2')
), b2 AS (
  SELECT k AS hu, weights[k + 1] AS b FROM (SELECT weights, unnest(range(32)) AS k FROM params WHERE name = 'b2')
), hidden AS (
  SELECT image_id, hu, greatest(sum(p * w) + any_value(b), 0.0) AS hv
  FROM pool JOIN w2 ON f * 256 + pi * 16 + pj = idx JOIN b2 USING (hu)
  GROUP BY 1, 2
), w3 AS (
  SELECT k // 10 AS hu, k % 10 AS cls, weights[k + 1] AS w
  FROM (SELECT weights, unnest(range(320)) AS k FROM params WHERE name = 'W3')
), b3 AS (
  SELECT k AS cls, weights[k + 1] AS b FROM (SELECT weights, unnest(range(10)) AS k FROM params WHERE name = 'b3')
), class_scores AS (
  SELECT image_id, cls, sum(hv * w) + any_value(b) AS z
  FROM hidden JOIN w3 USING (hu) JOIN b3 USING (cls)
  GROUP BY 1, 2
), scored AS (
  SELECT image_id, list(z ORDER BY cls) AS scores FROM class_scores GROUP BY image_id
)
SELECT split, count(*) AS n_examples,
       avg(CASE WHEN list_position(scores, list_max(scores)) - 1 = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(list_max(scores) + ln(list_sum(list_transform(scores, lambda q: exp(q - list_max(scores)))))
           - scores[label + 1]) AS softmax_loss,
       avg(list_sum(list_transform(scores, lambda q, i:
           CASE WHEN i - 1 = label THEN 0.0 ELSE greatest(0.0, q - scores[label + 1] + 1.0) END))) AS hinge_loss
FROM scored JOIN img USING (image_id)
WHERE split IN ('validation', 'test')
GROUP BY split
