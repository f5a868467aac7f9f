-- (p - onehot(label)) / N per usable example, N per model.
WITH ex AS (
  SELECT *, list_max(scores) AS m
  FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
  WHERE scores IS NOT NULL AND len(scores) > 0
    AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
    AND label IS NOT NULL AND label >= 0 AND label < len(scores)
), n AS (SELECT model_id, count(*) AS n FROM ex GROUP BY model_id)
SELECT ex.example_id, ex.model_id,
       list_transform(scores, lambda x, i:
         (exp(x - m) / list_sum(list_transform(scores, lambda y: exp(y - m)))
          - CASE WHEN i - 1 = label THEN 1.0 ELSE 0.0 END) / n.n) AS grad
FROM ex JOIN n USING (model_id)
