-- Every pixel of every full image with grid and centred coordinates.
WITH img AS (
  SELECT shard, image_id, any_value(height) AS height, any_value(width) AS width,
         any_value(pixels) AS pixels
  FROM labelled_images WHERE pixels IS NOT NULL AND len(pixels) = height * width
  GROUP BY shard, image_id
), px AS (
  SELECT shard, image_id, height, width, generate_subscripts(pixels, 1) - 1 AS pos,
         unnest(pixels) AS value
  FROM img
)
SELECT shard, image_id, CAST(pos AS INTEGER) AS pos,
       CAST(pos % width AS INTEGER) AS x, CAST(pos // width AS INTEGER) AS y,
       CAST(pos % width - width // 2 AS INTEGER) AS u, CAST(pos // width - height // 2 AS INTEGER) AS v,
       value
FROM px
