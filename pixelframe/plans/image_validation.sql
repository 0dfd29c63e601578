-- Distinct images that fail a check, with the first failed check.
WITH img AS (
  SELECT shard, image_id, any_value(label) AS label, any_value(height) AS height,
         any_value(width) AS width, any_value(pixels) AS pixels
  FROM labelled_images GROUP BY shard, image_id
), checked AS (
  SELECT shard, image_id,
    CASE WHEN pixels IS NULL THEN 'pixels_null'
         WHEN len(pixels) <> height * width THEN 'bad_length'
         WHEN list_bool_or(list_transform(pixels, lambda p: p < 0 OR p > 255)) THEN 'bad_value'
         WHEN label IS NULL THEN 'label_null'
         WHEN label NOT BETWEEN 0 AND 9 THEN 'bad_label' END AS reason
  FROM img
)
SELECT * FROM checked WHERE reason IS NOT NULL
