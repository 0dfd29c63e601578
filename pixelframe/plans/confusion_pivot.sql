-- Confusion counts of the default model per true label; cells with no prediction are null.
WITH log AS (
  SELECT DISTINCT prediction_id, label, label_prediction FROM predictions WHERE model_id = 'svc-alder'
)
SELECT label,
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '0'), 0) AS BIGINT) AS "0",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '1'), 0) AS BIGINT) AS "1",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '2'), 0) AS BIGINT) AS "2",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '3'), 0) AS BIGINT) AS "3",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '4'), 0) AS BIGINT) AS "4",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '5'), 0) AS BIGINT) AS "5",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '6'), 0) AS BIGINT) AS "6",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '7'), 0) AS BIGINT) AS "7",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '8'), 0) AS BIGINT) AS "8",
       CAST(NULLIF(count(*) FILTER (WHERE label_prediction = '9'), 0) AS BIGINT) AS "9"
FROM log GROUP BY label
