-- Distinct images per split and label with the label's share of the split.
WITH img AS (
  SELECT shard, image_id, any_value(split) AS split, any_value(label) AS label
  FROM labelled_images GROUP BY shard, image_id
), c AS (
  SELECT split, label, CAST(count(*) AS BIGINT) AS images FROM img GROUP BY split, label
)
SELECT split, label, images, images / sum(images) OVER (PARTITION BY split) AS share FROM c
