-- Every image with pixels, each pixel divided by 255.
SELECT shard, image_id, list_transform(any_value(pixels), lambda p: p / 255.0) AS features
FROM labelled_images WHERE pixels IS NOT NULL GROUP BY shard, image_id
