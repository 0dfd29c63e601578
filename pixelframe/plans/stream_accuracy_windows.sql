-- Hourly (UTC) accuracy of every deployed model over the deduplicated, labelled prediction log.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, label, label_prediction, scored_at FROM predictions
  WHERE label IS NOT NULL
)
SELECT model_id, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE label = label_prediction) AS BIGINT) AS correct,
       100.0 * count(*) FILTER (WHERE label = label_prediction) / count(*) AS accuracy
FROM log GROUP BY ALL
