-- Accuracy of the default deployed model over its deduplicated prediction log.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, label, label_prediction
  FROM predictions WHERE model_id = 'svc-alder'
)
SELECT 'svc-alder' AS model_id,
       CAST(count(label) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE label = label_prediction) AS BIGINT) AS correct,
       CASE WHEN count(label) > 0
            THEN 100.0 * count(*) FILTER (WHERE label = label_prediction) / count(label) END AS accuracy
FROM log
