-- Mean multiclass hinge loss with margin 1 per model.
SELECT model_id, count(*) AS n_examples,
       avg(list_sum(list_transform(scores, lambda x, i:
           CASE WHEN i - 1 = label THEN 0.0 ELSE greatest(0.0, x - scores[label + 1] + 1.0) END))) AS loss
FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
WHERE scores IS NOT NULL AND len(scores) > 0
  AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
  AND label IS NOT NULL AND label >= 0 AND label < len(scores)
GROUP BY model_id
