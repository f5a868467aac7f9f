-- Class probabilities of each example with finite scores.
SELECT example_id, model_id,
       list_transform(scores, lambda x: exp(x - m) / list_sum(list_transform(scores, lambda y: exp(y - m)))) AS probs
FROM (
  SELECT *, list_max(scores) AS m
  FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
  WHERE scores IS NOT NULL AND len(scores) > 0
    AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
)
