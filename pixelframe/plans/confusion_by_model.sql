-- Dense confusion matrix of every deployed model; null labels left out.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, label, label_prediction FROM predictions WHERE label IS NOT NULL
)
SELECT model_id, label,
       CAST(count(*) FILTER (WHERE label_prediction = '0') AS BIGINT) AS "0",
       CAST(count(*) FILTER (WHERE label_prediction = '1') AS BIGINT) AS "1",
       CAST(count(*) FILTER (WHERE label_prediction = '2') AS BIGINT) AS "2",
       CAST(count(*) FILTER (WHERE label_prediction = '3') AS BIGINT) AS "3",
       CAST(count(*) FILTER (WHERE label_prediction = '4') AS BIGINT) AS "4",
       CAST(count(*) FILTER (WHERE label_prediction = '5') AS BIGINT) AS "5",
       CAST(count(*) FILTER (WHERE label_prediction = '6') AS BIGINT) AS "6",
       CAST(count(*) FILTER (WHERE label_prediction = '7') AS BIGINT) AS "7",
       CAST(count(*) FILTER (WHERE label_prediction = '8') AS BIGINT) AS "8",
       CAST(count(*) FILTER (WHERE label_prediction = '9') AS BIGINT) AS "9"
FROM log GROUP BY model_id, label
