-- The whole image table, replays included.
SELECT shard, image_id, split, label, height, width, pixels, captured_at, ingested_at
FROM labelled_images
