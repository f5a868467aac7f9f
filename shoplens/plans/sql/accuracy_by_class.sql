-- Per-class recall per model.
SELECT model_id, label, count(*) AS n_examples, CAST(sum(hit) AS BIGINT) AS n_correct,
       sum(hit) / count(*) AS accuracy
FROM (
  SELECT model_id, label,
         CASE WHEN list_position(scores, list_max(scores)) - 1 = label THEN 1 ELSE 0 END AS hit
  FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
  WHERE scores IS NOT NULL AND len(scores) > 0
    AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
    AND label IS NOT NULL AND label >= 0 AND label < len(scores)
) GROUP BY model_id, label
