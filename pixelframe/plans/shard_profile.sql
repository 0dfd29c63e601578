-- One summary row per image shard.
WITH img AS (
  SELECT shard, image_id, count(*) AS copies, any_value(split) AS split, any_value(height) AS height,
         any_value(width) AS width, bool_or(label IS NULL) AS unlabelled,
         bool_or(pixels IS NULL OR len(pixels) <> height * width) AS bad_pixels,
         min(captured_at) AS first_captured_at, max(ingested_at) AS last_ingested_at
  FROM labelled_images GROUP BY shard, image_id
)
SELECT shard, any_value(split) AS split, any_value(height) AS height, any_value(width) AS width,
       CAST(count(*) AS BIGINT) AS images, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE unlabelled) AS BIGINT) AS unlabelled,
       CAST(count(*) FILTER (WHERE bad_pixels) AS BIGINT) AS bad_pixels,
       min(first_captured_at) AS first_captured_at, max(last_ingested_at) AS last_ingested_at
FROM img GROUP BY shard
