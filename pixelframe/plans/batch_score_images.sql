-- Every usable image scored by every stored model of its size: projection, logistic hidden layer,
-- softmax output; the index is the largest output (lowest on ties).
WITH img AS (
  SELECT shard, image_id, any_value(height) AS h, any_value(width) AS w,
         list_transform(any_value(pixels), lambda p: p / 255.0) AS f
  FROM labelled_images WHERE pixels IS NOT NULL AND len(pixels) = height * width
  GROUP BY shard, image_id
), comp AS (
  SELECT model_id, height, width, k, pc, unnest(range(k)) AS j FROM models
), z AS (
  SELECT c.model_id, img.shard, img.image_id, c.j,
         list_inner_product(img.f, list_transform(range(c.height * c.width), lambda i: c.pc[i * c.k + c.j + 1])) AS z
  FROM img JOIN comp c ON c.height = img.h AND c.width = img.w
), zl AS (
  SELECT model_id, shard, image_id, list(z ORDER BY j) AS z FROM z GROUP BY ALL
), units AS (
  SELECT model_id, k, weights, unnest(range(2 * k)) AS u FROM models
), hid AS (
  SELECT zl.model_id, zl.shard, zl.image_id, m.u,
         1 / (1 + exp(-(list_inner_product(zl.z, list_transform(range(m.k), lambda j: m.weights[j * 2 * m.k + m.u + 1]))
                       + m.weights[2 * m.k * m.k + m.u + 1]))) AS h
  FROM zl JOIN units m USING (model_id)
), hl AS (
  SELECT model_id, shard, image_id, list(h ORDER BY u) AS h FROM hid GROUP BY ALL
), classes AS (
  SELECT model_id, k, weights, labels, unnest(range(len(labels))) AS c FROM models
), o AS (
  SELECT hl.model_id, hl.shard, hl.image_id, m.c, m.labels,
         list_inner_product(hl.h, list_transform(range(2 * m.k),
                            lambda u: m.weights[2 * m.k * m.k + 2 * m.k + u * len(m.labels) + m.c + 1]))
         + m.weights[2 * m.k * m.k + 2 * m.k + 2 * m.k * len(m.labels) + m.c + 1] AS o
  FROM hl JOIN classes m USING (model_id)
), best AS (
  SELECT model_id, shard, image_id, any_value(labels) AS labels,
         first(c ORDER BY o DESC, c ASC) AS idx, max(o) AS top, list(o) AS os
  FROM o GROUP BY model_id, shard, image_id
)
SELECT model_id, shard, image_id, CAST(idx AS DOUBLE) AS label_index_prediction,
       labels[idx + 1] AS label_prediction,
       1.0 / list_sum(list_transform(os, lambda x: exp(x - top))) AS confidence
FROM best
