-- Labelled full 28x28 images as text label and pixel/255 features.
SELECT shard, image_id, CAST(any_value(label) AS VARCHAR) AS label,
       list_transform(any_value(pixels), lambda p: p / 255.0) AS features
FROM labelled_images
WHERE height = 28 AND width = 28 AND label IS NOT NULL AND pixels IS NOT NULL
  AND len(pixels) = height * width
GROUP BY shard, image_id
