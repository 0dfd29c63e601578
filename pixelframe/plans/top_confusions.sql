-- The three most frequent (true, predicted) mistakes of every deployed model.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, label, label_prediction FROM predictions
), pairs AS (
  SELECT model_id, label, label_prediction, CAST(count(*) AS BIGINT) AS mistakes
  FROM log WHERE label IS NOT NULL AND label_prediction <> label
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model_id
              ORDER BY mistakes DESC, label, label_prediction) AS INTEGER) AS rank
  FROM pairs
)
SELECT model_id, rank, label, label_prediction, mistakes FROM ranked WHERE rank <= 3
