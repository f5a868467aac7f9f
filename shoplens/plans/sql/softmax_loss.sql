-- Mean cross-entropy per model, computed with the row maximum subtracted.
SELECT model_id, count(*) AS n_examples,
       avg(m + ln(list_sum(list_transform(scores, lambda x: exp(x - m)))) - scores[label + 1]) AS loss
FROM (
  SELECT *, list_max(scores) AS m
  FROM (SELECT DISTINCT ON (example_id, model_id) * FROM example_scores)
  WHERE scores IS NOT NULL AND len(scores) > 0
    AND list_bool_and(list_transform(scores, lambda x: x IS NOT NULL AND isfinite(x)))
    AND label IS NOT NULL AND label >= 0 AND label < len(scores)
) GROUP BY model_id
