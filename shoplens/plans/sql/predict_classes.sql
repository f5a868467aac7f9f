-- Best class of each example with finite scores; lowest index on ties.
SELECT example_id, model_id,
       CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
WHERE scores IS NOT NULL AND len(scores) > 0
  AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
