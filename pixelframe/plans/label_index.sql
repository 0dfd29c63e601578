-- Label dictionary (image count descending, ties by text) and each distinct image's label index.
WITH img AS (
  SELECT DISTINCT shard, image_id, CAST(label AS VARCHAR) AS label FROM labelled_images WHERE label IS NOT NULL
), dict AS (
  SELECT label, row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1 AS position FROM img GROUP BY label
)
SELECT img.shard, img.image_id, img.label, CAST(dict.position AS DOUBLE) AS label_index
FROM img JOIN dict USING (label)
