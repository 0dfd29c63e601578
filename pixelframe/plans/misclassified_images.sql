-- Every wrong logged prediction with its stored image.
WITH log AS (
  SELECT DISTINCT prediction_id, model_id, shard, image_id, label, label_prediction, scored_at
  FROM predictions WHERE label IS NOT NULL AND label_prediction <> label
), images AS (
  SELECT shard, image_id, any_value(height) AS height, any_value(width) AS width,
         any_value(pixels) AS pixels
  FROM labelled_images GROUP BY shard, image_id
)
SELECT l.prediction_id, l.model_id, l.shard, l.image_id, l.label, l.label_prediction, l.scored_at,
       i.height, i.width, i.pixels
FROM log l JOIN images i USING (shard, image_id)
