"""Jobs over the decoded image table ``labelled_images``: features, pixel tables, audits and profiles.

Each job takes ``(spark, folder)``; row filters and column selections are pushed into the Parquet scan,
and replayed rows are dropped on the image key before any explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import pixels as px
from pixelframe.operators import images as ops
from pixelframe.session import fresh_dir
from pixelframe.sources.tables import read_table

IMAGE_COLUMNS = ["shard", "image_id", "split", "label", "height", "width", "pixels", "captured_at",
                 "ingested_at"]


def images(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled image table, all columns."""
    return read_table(spark, folder, "labelled_images")


def pixel_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every image with non-null pixels as ``features`` = pixel / 255, one row per image."""
    rows = images(spark, folder).where(F.col("pixels").isNotNull()).select(*ops.KEY, "pixels")
    return ops.normalize(ops.distinct_images(rows)).select(*ops.KEY, "features")


def feature_table(spark: SparkSession, folder: str, height: int = 28, width: int = 28) -> DataFrame:
    """Training table of text label and dense vector for labelled full images of one size."""
    rows = ops.usable(images(spark, folder), height, width).select(*ops.KEY, "label", "pixels")
    return ops.to_features(ops.distinct_images(rows))


def pixel_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse pixel table: the non-zero pixels of every image with their positions."""
    rows = images(spark, folder).where(F.col("pixels").isNotNull()).select(*ops.KEY, "pixels")
    return ops.nonzero_pixels(ops.distinct_images(rows))


def pixel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Long pixel table with grid and centred coordinates for every full image."""
    rows = (
        images(spark, folder)
        .where(F.col("pixels").isNotNull() & px.has_shape())
        .select(*ops.KEY, "height", "width", "pixels")
    )
    return ops.pixel_coordinates(ops.distinct_images(rows))


def rebalance_cache(spark: SparkSession, folder: str, partitions: int = 16) -> DataFrame:
    """The whole image table, replays included, spread by key over ``partitions`` and cached.

    The caller releases it with ``unpersist()`` when the repeated passes are done.
    """
    return ops.rebalance(images(spark, folder).select(*IMAGE_COLUMNS), partitions)


def validate_images(spark: SparkSession, folder: str, out: str) -> tuple[str, str]:
    """Write every distinct image once to ``out``, partitioned by ``outcome``: ``clean`` or its reason.

    The clean table is the ``outcome=clean`` partition and the quarantine is every other partition, rows
    whole with their ``reason``. One job checks and writes both, so the table is scanned and shuffled once,
    and a rerun into the same folder replaces the previous outcome. Returns the two table paths; the
    quarantine path is the whole folder, read with ``outcome <> 'clean'``.
    """
    checked = ops.distinct_images(images(spark, folder)).withColumn("reason", ops.failure_reason())
    outcome = F.coalesce(F.col("reason"), F.lit("clean"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return f"{out}/outcome=clean", out


def image_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every image into clean and quarantined partitions under a fresh run folder; return the
    quarantine as ``shard, image_id, reason``."""
    _, checked = validate_images(spark, folder, fresh_dir(spark, "image_validation"))
    quarantined = spark.read.parquet(checked).where(F.col("outcome") != "clean")
    return quarantined.select(*ops.KEY, "reason")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct images per split and label, with each label's share of its split."""
    return ops.label_distribution(images(spark, folder))


def shard_drift(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Per shard how far its label distribution lies from the training split's, to flag sources whose labels drift."""
    return ops.label_drift(images(spark, folder), threshold)


def repair_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill in unusable image labels from the true labels in the prediction log, and tell what became of each label.

    The repaired image table is written to ``images`` below ``out`` (a new folder by default), and the images that need a
    label by hand are listed in ``unresolved`` beside it.
    """
    out = out or fresh_dir(spark, "repaired-labels")
    log = read_table(spark, folder, "predictions").select(*ops.KEY, "label")
    ops.repair_labels(images(spark, folder), log).write.parquet(f"{out}/images")
    repaired = spark.read.parquet(f"{out}/images").select(*ops.KEY, "stored_label", "label", "status")
    repaired.where(F.col("status").isin("conflict", "missing")).write.parquet(f"{out}/unresolved")
    return repaired


def shard_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per shard: shape, size, replays, unusable rows and arrival span."""
    cols = ["shard", "image_id", "split", "label", "height", "width", "pixels", "captured_at", "ingested_at"]
    return ops.shard_profile(images(spark, folder).select(*cols))


def approx_ink_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per digit: image count and approximate median and 90th percentile of ink per image."""
    rows = (
        images(spark, folder)
        .where(F.col("label").between(0, 9) & F.col("pixels").isNotNull() & px.has_shape())
        .select(*ops.KEY, "label", px.ink().alias("ink"))
    )
    # Ink is computed before replays are dropped, so the shuffle moves one number per image, not arrays.
    return ops.ink_quantiles(ops.distinct_images(rows))
