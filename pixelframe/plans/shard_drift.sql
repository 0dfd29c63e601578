-- Half the summed differences between each shard's label shares and those of the training split.
WITH img AS (
  SELECT shard, image_id, any_value(split) AS split, any_value(label) AS label
  FROM labelled_images GROUP BY shard, image_id
), train AS (
  SELECT label, count(*) / sum(count(*)) OVER () AS share
  FROM img WHERE split = 'train' AND label IS NOT NULL GROUP BY label
), own AS (
  SELECT shard, count(label) AS images FROM img GROUP BY shard
), labels AS (
  SELECT DISTINCT label FROM img WHERE label IS NOT NULL
), parts AS (
  SELECT own.shard, own.images, labels.label,
    (SELECT count(*) FROM img WHERE img.shard = own.shard AND img.label = labels.label) / own.images AS share
  FROM own CROSS JOIN labels WHERE own.images > 0
), distances AS (
  SELECT shard, sum(abs(parts.share - coalesce(train.share, 0))) / 2 AS distance
  FROM parts LEFT JOIN train USING (label) WHERE EXISTS (FROM train) GROUP BY shard
)
SELECT shard, CAST(images AS BIGINT) AS images, distance, distance > 0.2 AS drifted
FROM own LEFT JOIN distances USING (shard)
