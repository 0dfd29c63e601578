"""Loading labelled images from real IDX files by ranges of records.

The headers of all files are read first, on the cluster, which tells how many records each valid pair holds. These are
then planned as ranges, and every task opens the two files and seeks to its own range. So a large file is read by many
tasks, and none holds a whole file. Gzip files can't be entered in the middle: one task inflates such a pair as a stream.

Files are opened through Arrow's file systems: local and mounted folders, ``hdfs://``, ``s3://`` and ``gs://``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.sources import idx

log = logging.getLogger("pixelframe")

MOST_TASKS = 10_000
COLUMNS = ["shard", "split", "image_id", "label", "height", "width", "pixels"]


class InvalidPairError(ValueError):
    """A pair of IDX files that failed its audit and can't be left out."""


def report_invalid(audited: DataFrame, strict: bool = False) -> None:
    """Log every pair whose status isn't ok; raise instead if ``strict``, or if there are pairs but none is ok."""
    invalid = audited.where(F.col("status") != "ok").select("shard", "status")
    first = invalid.orderBy("shard").first()
    if first and (strict or audited.where(F.col("status") == "ok").isEmpty()):
        raise InvalidPairError(f"pair {first.shard} is invalid: {first.status}")
    if first:
        for row in invalid.toLocalIterator():
            log.warning("left out pair %s: %s", row.shard, row.status)


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def _headers(spark: SparkSession, files: list[tuple[str, str, int]]) -> DataFrame:
    """``(path, content, bytes, readable)`` for files given as path, location and size; see :func:`idx.expand_heads`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, location, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, inner = open_store(location)
                with store.open_input_file(inner) as file:
                    found = idx.measure(file) if path.endswith(".gz") else (file.read(idx.IMAGES_HEADER), size, True)
                rows.append((path, *found))
            types = [pa.string(), pa.binary(), pa.int64(), pa.bool_()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  names=["path", "content", "bytes", "readable"])

    # Gzip files are inflated here, so they are dealt out evenly.
    listed = spark.createDataFrame(files, "path string, location string, size long")
    return listed.repartition(max(1, min(len(files), 1000))).mapInArrow(read, idx.HEADS_SCHEMA)


def _records(pairs: DataFrame, max_records: int | None) -> DataFrame:
    """Records of audited pairs ``(shard, split, labels_at, images_at, ...)``, read by ranges."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                streams = []
                for location, header, size in ((row["labels_at"], idx.LABELS_HEADER, 1),
                                               (row["images_at"], idx.IMAGES_HEADER, row["height"] * row["width"])):
                    store, inner = open_store(location)
                    file = store.open_input_file(inner)
                    if inner.endswith(".gz"):
                        file = idx.at_first_record(file, header)
                    else:
                        file.seek(header + row["first_id"] * size)
                    streams.append(file)
                try:
                    yield from idx.read_records(row["shard"], row["first_id"], row["records"], row["height"],
                                                row["width"], *streams)
                finally:
                    for stream in streams:
                        stream.close()

    planned = idx.record_ranges(idx.limited(pairs, max_records),
                                F.col("labels_at").endswith(".gz") | F.col("images_at").endswith(".gz"))
    planned = planned.select("shard", "first_id", "records", "height", "width", "labels_at", "images_at")
    # The plan's rows are tiny, so their number and not their size must decide how many tasks read.
    tasks = max(1, min(planned.count(), MOST_TASKS))
    records = planned.repartition(tasks).mapInArrow(read, idx.RECORD_SCHEMA)
    split = F.substring_index(F.substring_index("shard", "/", -1), "-", 1)
    return records.withColumn("split", split).select(COLUMNS)


def load_idx_folder(spark: SparkSession, folder: str, split: str | None = None,
                    max_records: int | None = None) -> DataFrame:
    """Labelled images of all valid file pairs in ``folder`` and the folders below it.

    Pairs are recognised by the usual file names, gzipped or not, as :mod:`pixelframe.sources.idx` describes. ``split``
    keeps the pairs whose names begin with it. With ``max_records`` each pair gives its first records only. A pair's
    ``shard`` is its path below the folder. Invalid pairs are logged with their status and give no rows, and neither
    does a folder without pairs.
    """
    store, root = open_store(folder)
    root = root.rstrip("/")
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    files = [(f.path.removeprefix(root), f"{folder.rstrip('/')}{f.path.removeprefix(root)}", f.size)
             for f in found if f.is_file]
    heads = idx.header_words(idx.describe(_headers(spark, files)))
    audited = idx.audit(idx.pair_headers(heads))
    if split is not None:
        audited = audited.where(F.col("split") == split)
    # The audit inflates gzip files, so its few numbers are kept for the records.
    audited = audited.persist()
    for row in audited.where(F.col("status") != "ok").toLocalIterator():
        log.warning("left out pair %s: %s", row.shard, row.status)
    base = F.concat(F.lit(folder.rstrip("/")), F.col("shard"))
    at = {f"{side}_at": F.concat(base, F.lit(suffix), F.when(F.col(f"{side}_gzipped"), ".gz").otherwise(""))
          for side, suffix in (("labels", idx.LABELS_SUFFIX), ("images", idx.IMAGES_SUFFIX))}
    return _records(audited.where(F.col("status") == "ok").withColumns(at), max_records)


def load_idx_files(spark: SparkSession, labels: str, images: str, max_records: int | None = None) -> DataFrame:
    """Labelled images of one pair of files with any names; a name ending in ``.gz`` is a gzip file.

    The pair's ``shard`` is the path of the labels file, without the usual suffix if it has that. Raises
    :class:`InvalidPairError` with the pair's status if it isn't valid.
    """
    shard = labels.removesuffix(".gz").removesuffix(idx.LABELS_SUFFIX)
    files = []
    for location, suffix in ((labels, idx.LABELS_SUFFIX), (images, idx.IMAGES_SUFFIX)):
        store, inner = open_store(location)
        info = store.get_file_info(inner)
        if info.is_file:
            files.append((f"{shard}{suffix}{'.gz' * location.endswith('.gz')}", location, info.size))
    if not files:
        raise InvalidPairError(f"pair {shard} is invalid: missing_file")
    pair = idx.audit(idx.pair_headers(idx.header_words(idx.describe(_headers(spark, files))))).persist()
    report_invalid(pair, strict=True)
    return _records(pair.withColumns({"labels_at": F.lit(labels), "images_at": F.lit(images)}), max_records)
