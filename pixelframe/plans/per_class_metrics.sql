-- Precision, recall and F1 per deployed model and digit class.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, label, label_prediction FROM predictions
), grid AS (
  SELECT DISTINCT model_id, c.cls FROM log,
    (SELECT CAST(range AS VARCHAR) AS cls FROM range(10)) c
), counts AS (
  SELECT g.model_id, g.cls,
         CAST(count(*) FILTER (WHERE l.label = g.cls) AS BIGINT) AS support,
         CAST(count(*) FILTER (WHERE l.label_prediction = g.cls) AS BIGINT) AS predicted,
         CAST(count(*) FILTER (WHERE l.label = g.cls AND l.label_prediction = g.cls) AS BIGINT) AS true_positive
  FROM grid g LEFT JOIN log l ON l.model_id = g.model_id AND l.label IS NOT NULL
  GROUP BY g.model_id, g.cls
), ratios AS (
  SELECT model_id, cls AS class, support, predicted, true_positive,
         CASE WHEN predicted > 0 THEN true_positive / predicted END AS precision,
         CASE WHEN support > 0 THEN true_positive / support END AS recall
  FROM counts
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM ratios
