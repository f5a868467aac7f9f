-- Counts of (label, prediction) per model over usable examples.
SELECT model_id, label, prediction, count(*) AS n_examples
FROM (
  SELECT model_id, label,
         CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
  FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
  WHERE scores IS NOT NULL AND len(scores) > 0
    AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
    AND label IS NOT NULL AND label >= 0 AND label < len(scores)
) GROUP BY ALL
