"""Operators over image tables ``(shard, image_id, split, label, height, width, pixels, ...)``.

``(shard, image_id)`` is the key of an image; replayed rows repeat it as exact copies. All operators
deduplicate on the key *before* any explode, so the shuffle moves one array per image rather than one
row per pixel, and the hash of the full key spreads a hot shard over every task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.functions import pixels as px

KEY = ["shard", "image_id"]


def distinct_images(images: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per image key: replays are exact copies, so any copy stands for the image."""
    return images.dropDuplicates(key)


def normalize(images: DataFrame, pixels: str = "pixels", out: str = "features") -> DataFrame:
    """Append ``out`` = every pixel divided by 255, as ``array<double>`` of the same length."""
    return images.withColumn(out, px.normalized(pixels))


def usable(images: DataFrame, height: int | None = None, width: int | None = None) -> DataFrame:
    """Rows with a label and a full pixel array, optionally of one image size only."""
    cond = F.col("label").isNotNull() & F.col("pixels").isNotNull() & px.has_shape()
    if height is not None:
        cond = cond & (F.col("height") == height)
    if width is not None:
        cond = cond & (F.col("width") == width)
    return images.where(cond)


def to_features(images: DataFrame, label: str = "label", pixels: str = "pixels",
                keep: list[str] = KEY) -> DataFrame:
    """The training table: label as decimal text and a dense ``features`` vector of pixel/255."""
    return images.select(
        *keep,
        F.col(label).cast("string").alias("label"),
        array_to_vector(px.normalized(pixels)).alias("features"),
    )


def nonzero_pixels(images: DataFrame, keep: list[str] = KEY, pixels: str = "pixels") -> DataFrame:
    """Sparse pixel table: one row per non-zero array element with its 0-based position."""
    exploded = images.select(*keep, F.posexplode(pixels).alias("pos", "value"))
    return exploded.where(F.col("value") != 0).select(*keep, F.col("pos").cast("int"), "value")


def pixel_coordinates(images: DataFrame, keep: list[str] = KEY) -> DataFrame:
    """Long pixel table with grid (x, y) and centred (u, v) coordinates, zeros included.

    The centre is the integer ``(width div 2, height div 2)``, so 14 for a 28-pixel side.
    """
    # Whole-number arithmetic, and the centre once per image: this runs for every pixel.
    centred = images.select(*keep, "width", F.expr("int(width div 2)").alias("_cx"), F.expr("int(height div 2)").alias("_cy"),
                            F.posexplode("pixels").alias("pos", "value"))
    placed = centred.select("*", (F.col("pos") % F.col("width")).alias("x"), F.expr("int(pos div width)").alias("y"))
    return placed.select(*keep, "pos", "x", "y", (F.col("x") - F.col("_cx")).alias("u"),
                         (F.col("y") - F.col("_cy")).alias("v"), "value")


def rebalance(images: DataFrame, partitions: int = 16, key: list[str] = KEY,
              level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Spread rows over ``partitions`` by hash of the key, order them within each partition, and cache.

    Hashing the key (not round robin) makes a rerun place every row in the same partition and order,
    which repeated passes such as iterative training rely on. Caching spills to disk rather than
    recomputing; call ``unpersist()`` on the result to release it.
    """
    spread = images.repartition(partitions, *key).sortWithinPartitions(*key)
    return spread.persist(level)


# Reasons an image is quarantined, in the order they are tested; the first that applies is reported.
REASONS = ("pixels_null", "bad_length", "bad_value", "label_null", "bad_label")


def failure_reason(label: str = "label") -> F.Column:
    """The first failed check of an image row, or null when the row passes every check."""
    return (
        F.when(F.col("pixels").isNull(), F.lit("pixels_null"))
        .when(~px.has_shape(), F.lit("bad_length"))
        .when(px.out_of_range(), F.lit("bad_value"))
        .when(F.col(label).isNull(), F.lit("label_null"))
        .when(~F.col(label).between(0, 9), F.lit("bad_label"))
    )


def validate(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct images into (clean rows, quarantined ``shard, image_id, reason``)."""
    checked = distinct_images(images).withColumn("reason", failure_reason())
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantine = checked.where(F.col("reason").isNotNull()).select(*KEY, "reason")
    return clean, quarantine


def label_distribution(images: DataFrame) -> DataFrame:
    """Distinct images per split and label (null and tool codes included) and their share of the split."""
    per_image = distinct_images(images.select(*KEY, "split", "label"))
    counts = per_image.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    total = F.sum("images").over(Window.partitionBy("split"))
    return counts.withColumn("share", (F.col("images") / total).cast("double"))


def label_drift(images: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per shard the distance between its label distribution and the training split's, and whether it is too large.

    The distance is half the sum of absolute differences of the labels' shares, so it lies between 0 and 1. Images are
    counted per shard and label first, which leaves little for the join.
    """
    counts = distinct_images(images.select(*KEY, "split", "label")).groupBy("shard", "split", "label").agg(
        F.count(F.lit(1)).alias("n"))
    known = counts.where(F.col("label").isNotNull())
    train = known.where(F.col("split") == "train").groupBy("label").agg(F.sum("n").alias("train_n"))
    total = train.agg(F.sum("train_n")).first()[0]
    own = counts.groupBy("shard").agg(
        F.coalesce(F.sum(F.when(F.col("label").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("images"))
    share = F.coalesce(F.col("train_n"), F.lit(0)) / F.lit(total).cast("double")
    # Labels that a shard lacks differ by their whole training share, so all shares sum to 1 less those it has.
    apart = known.join(train, "label", "left").join(own, "shard").groupBy("shard").agg(
        F.sum(F.abs(F.col("n") / F.col("images") - share) - share).alias("apart"))
    distance = F.when(F.col("apart").isNotNull(), F.greatest((F.col("apart") + 1) / 2, F.lit(0.0)))
    return own.join(apart, "shard", "left").select(
        "shard", "images", distance.alias("distance")).withColumn("drifted", F.col("distance") > threshold)


def repair_labels(images: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct ``images`` with unusable labels replaced by the true label that ``log(shard, image_id, label)`` gives.

    Digits 0 to 9 are usable, also as text in the log. The columns ``stored_label`` and ``status`` are added. Status is
    ``kept``; ``repaired``; ``conflict`` where the log holds several digits; or ``missing`` where it holds none. The last two
    leave the label null.
    """
    known = log.where(F.col("label").isin([str(digit) for digit in range(10)])).groupBy(*KEY).agg(
        F.min("label").alias("_least"), F.max("label").alias("_most"))
    joined = distinct_images(images).withColumnRenamed("label", "stored_label").join(known, KEY, "left")
    status = (F.when(F.col("stored_label").between(0, 9), "kept").when(F.col("_least").isNull(), "missing")
              .when(F.col("_least") == F.col("_most"), "repaired").otherwise("conflict"))
    label = F.when(F.col("status") == "kept", F.col("stored_label")).when(
        F.col("status") == "repaired", F.col("_least").cast("int"))
    return joined.withColumn("status", status).withColumn("label", label).drop("_least", "_most")


def shard_profile(images: DataFrame) -> DataFrame:
    """Per shard: shape, distinct images, all rows, unlabelled and bad-pixel images, arrival span.

    Two aggregation levels: first per image key (which spreads the hot shard over many tasks and
    collapses replays), then per shard over the much smaller per-image rows.
    """
    bad = F.col("pixels").isNull() | ~px.has_shape()
    per_image = images.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("split").alias("split"),
        F.first("height").alias("height"),
        F.first("width").alias("width"),
        F.max(F.col("label").isNull().cast("int")).alias("unlabelled"),
        F.max(bad.cast("int")).alias("bad_pixels"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_image.groupBy("shard").agg(
        F.first("split").alias("split"),
        F.first("height").alias("height"),
        F.first("width").alias("width"),
        F.count(F.lit(1)).alias("images"),
        F.sum("copies").cast("long").alias("rows"),
        F.sum("unlabelled").cast("long").alias("unlabelled"),
        F.sum("bad_pixels").cast("long").alias("bad_pixels"),
        F.min("first_captured_at").alias("first_captured_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def ink_quantiles(inked: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9),
                  accuracy: int = 10_000) -> DataFrame:
    """Per label: exact image count and approximate quantiles of the ``ink`` column.

    ``percentile_approx`` merges fixed-size sketches (partial aggregation), so a label holding a third
    of all images never gathers its rows in one task. Each estimate is an observed ink value whose rank
    is within ``images / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("ink", list(quantiles), accuracy)
    agg = inked.groupBy("label").agg(F.count(F.lit(1)).alias("images"), q.alias("_q"))
    names = [f"ink_p{int(round(x * 100))}" for x in quantiles]
    return agg.select("label", "images", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
