-- Non-zero pixels of every image with their 0-based positions.
WITH img AS (
  SELECT shard, image_id, any_value(pixels) AS pixels
  FROM labelled_images WHERE pixels IS NOT NULL GROUP BY shard, image_id
), px AS (
  SELECT shard, image_id, CAST(generate_subscripts(pixels, 1) - 1 AS INTEGER) AS pos,
         unnest(pixels) AS value
  FROM img
)
SELECT * FROM px WHERE value <> 0
