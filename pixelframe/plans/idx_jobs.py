"""Jobs over the landed IDX file listing ``idx_files``: headers, audits and decoded records.

Each job takes ``(spark, folder)`` and reads ``<folder>/idx_files.parquet``. Only pairs whose audit
status is ``ok`` are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import pixels as px
from pixelframe.session import fresh_dir
from pixelframe.sources import idx
from pixelframe.sources.idx_export import export_images
from pixelframe.sources.idx_folder import report_invalid
from pixelframe.sources.tables import read_table

RECORD_COLUMNS = ["shard", "image_id", "label", "height", "width", "pixels"]
AUDIT_COLUMNS = ["shard", "split", "labels_count", "images_count", "height", "width", "status"]


def listing(spark: SparkSession, folder: str) -> idx.IdxListing:
    """The IDX view of ``<folder>/idx_files.parquet``."""
    return idx.IdxListing(read_table(spark, folder, "idx_files"))


def idx_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: side, gzip flag, the four header words and the inflated length."""
    return listing(spark, folder).headers.select(
        "path", "side", "gzipped", "magic", "count", "height", "width", "bytes")


def idx_magic_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: the magic its name promises, the magic it holds, and a status."""
    return idx.magic_check(listing(spark, folder).headers)


def idx_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard: both declared counts, and whether a side is missing or the counts differ."""
    return idx.pair_check(listing(spark, folder).pairs)


def idx_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard: split, counts, image size and the first failed check (or ok)."""
    return listing(spark, folder).audit.select(*AUDIT_COLUMNS)


def idx_label_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every label of every valid pair as ``shard, image_id, label``; image bytes are never cut."""
    return listing(spark, folder).records(images=False).select("shard", "image_id", "label")


def idx_image_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every image of every valid pair as ``shard, image_id, height, width, pixels``."""
    return listing(spark, folder).records(labels=False).select(
        "shard", "image_id", "height", "width", "pixels")


def label_image_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled records of every valid pair: label ``k`` with image ``k``."""
    return listing(spark, folder).records().select(*RECORD_COLUMNS)


def idx_gzip_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled records of the valid pairs whose two files are both gzipped."""
    files = listing(spark, folder)
    both = files.audit.where(F.col("labels_gzipped") & F.col("images_gzipped"))
    return files.records(statuses=both).select(*RECORD_COLUMNS)


def first_n(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The first ``n`` records of each valid pair in file order; none when ``n <= 0``.

    The limit is applied when the pairs are cut, so later records are never decoded.
    """
    return listing(spark, folder).records(max_records=n).select(*RECORD_COLUMNS)


def dataset_split_scan(spark: SparkSession, folder: str, root: str = "/landing/idx/", split: str = "train",
                       strict: bool = False) -> DataFrame:
    """Records of every valid pair of ``split`` (``train`` or ``t10k``) under the path prefix ``root``.

    Every other pair is reported in the log with its status. The job fails instead if ``strict`` is set and a pair isn't
    valid, or if there are pairs but none is valid.
    """
    files = listing(spark, folder)
    chosen = files.audit.where(F.col("shard").startswith(root) & (F.col("split") == split))
    # Written once, since the audit inflates every gzip file.
    path = fresh_dir(spark, "split-audit")
    chosen.write.parquet(path)
    audited = spark.read.parquet(path)
    report_invalid(audited, strict)
    return files.records(statuses=audited).select("shard", F.lit(split).alias("split"), *RECORD_COLUMNS[1:])


def export_idx_dataset(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean labelled images as IDX file pairs below ``out``, one for each split and image size.

    Returns each file's path, number of records, length and SHA-256. A rerun replaces the files.
    """
    images = read_table(spark, folder, "labelled_images").where(
        F.col("split").isin("train", "t10k") & F.col("label").between(0, 9) & F.col("pixels").isNotNull()
        & px.has_shape() & ~px.out_of_range())
    return export_images(images, out or fresh_dir(spark, "idx-export"), fresh_dir(spark, "idx-parts"))
