-- Accuracy of every deployed model per UTC day of scoring.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, scored_at, label, label_prediction FROM predictions
)
SELECT model_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,
       CAST(count(label) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE label = label_prediction) AS BIGINT) AS correct,
       CASE WHEN count(label) > 0
            THEN 100.0 * count(*) FILTER (WHERE label = label_prediction) / count(label) END AS accuracy
FROM log GROUP BY ALL
