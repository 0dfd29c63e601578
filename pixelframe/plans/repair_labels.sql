-- Unusable image labels replaced by the one digit that the prediction log gives for the image.
WITH img AS (
  SELECT shard, image_id, any_value(label) AS stored_label FROM labelled_images GROUP BY shard, image_id
), evidence AS (
  SELECT shard, image_id, count(DISTINCT label) AS digits, min(label)::INT AS digit
  FROM predictions WHERE regexp_full_match(label, '[0-9]') GROUP BY shard, image_id
), judged AS (
  SELECT *, CASE WHEN stored_label BETWEEN 0 AND 9 THEN 'kept' WHEN digits IS NULL THEN 'missing'
                 WHEN digits = 1 THEN 'repaired' ELSE 'conflict' END AS status
  FROM img LEFT JOIN evidence USING (shard, image_id)
)
SELECT shard, image_id, stored_label,
       CASE status WHEN 'kept' THEN stored_label WHEN 'repaired' THEN digit END AS label, status
FROM judged
