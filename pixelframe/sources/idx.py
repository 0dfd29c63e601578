"""IDX file decoding over a file listing ``(path, modification_time, length, content)``.

An IDX pair is a labels file and an images file in one folder that share a name prefix::

    labels: int32 magic 2049, int32 count, then one unsigned byte per label
    images: int32 magic 2051, int32 count, int32 height, int32 width, then height*width bytes per image

Header words are unsigned 32-bit big-endian. The path without ``-labels-idx1-ubyte`` /
``-images-idx3-ubyte`` (and an optional ``.gz``) is the pair's *shard*; the file-name prefix before the
first ``-`` is its *split* (``train`` or ``t10k``).

How the work is laid out on Spark:

* Header words are plain column expressions over the first 16 bytes of each file, so the audit
  shuffles a few numbers per file, never file contents. Gzip files are inflated as a stream to find these bytes
  and the length, and once more to cut their records, so they are never held inflated.
* Records are decoded from pairs: the two files of a valid shard are joined on the shard (one shuffle
  of raw bytes; Spark's adaptive execution turns it into a broadcast when the measured side is small),
  cut into ranges of whole records by ``substring`` in the JVM, and each range is turned into rows by
  NumPy inside ``mapInArrow``. Labels and pixels of a record come out of the same chunk, so labels
  and images are paired without a join on the image key.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.functions.packed import packed_rows

# File-name suffixes of the two sides of a pair, and the magic number and header size each must have.
LABELS_SUFFIX = "-labels-idx1-ubyte"
IMAGES_SUFFIX = "-images-idx3-ubyte"
LABELS_MAGIC = 2049
IMAGES_MAGIC = 2051
LABELS_HEADER = 8
IMAGES_HEADER = 16

# Payload bytes per decoded chunk: bounds the size of one Arrow batch and of one task's working set.
CHUNK_BYTES = 8 << 20
# Records per Arrow batch handed back to Spark.
BATCH_RECORDS = 4096

_NAME = r"^(.*)-(labels-idx1|images-idx3)-ubyte(\.gz)?$"

RECORD_SCHEMA = ("shard string, image_id bigint, label int, height int, width int, pixels array<int>")


def describe(files: DataFrame) -> DataFrame:
    """Add ``shard``, ``side`` (labels / images), ``gzipped`` and ``split`` columns derived from ``path``.

    Rows whose name has neither suffix get a null ``side`` and ``shard``.
    """
    side = F.regexp_extract("path", _NAME, 2)
    shard = F.regexp_extract("path", _NAME, 1)
    known = side != ""
    return files.select(
        "*",
        F.when(known, shard).alias("shard"),
        F.when(known, F.when(side == "labels-idx1", "labels").otherwise("images")).alias("side"),
        F.col("path").endswith(".gz").alias("gzipped"),
        F.when(known, F.substring_index(F.substring_index(shard, "/", -1), "-", 1)).alias("split"),
    )


def measure(stream: BinaryIO, step: int = 1 << 20) -> tuple[bytes | None, int | None, bool]:
    """``(first header bytes, inflated length, True)`` of a gzip stream, or ``(None, None, False)`` if it is broken.

    The stream is inflated to its end, ``step`` bytes at a time, so only a valid one counts and none is held whole.
    """
    try:
        with gzip.GzipFile(fileobj=stream) as inflated:
            head = inflated.read(IMAGES_HEADER)
            length = len(head)
            while part := inflated.read(step):
                length += len(part)
        return head, length, True
    except (OSError, EOFError, zlib.error):
        return None, None, False


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, head, length, packed in zip(*(batch.column(c) for c in ("path", "content", "bytes", "packed"))):
            found = measure(BytesIO(packed.as_py())) if packed.is_valid else (head.as_py(), length.as_py(), True)
            rows.append((path.as_py(), *found))
        types = [pa.string(), pa.binary(), pa.int64(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["path", "content", "bytes", "readable"])


HEADS_SCHEMA = "path string, content binary, bytes bigint, readable boolean"


def expand_heads(files: DataFrame) -> DataFrame:
    """The listing with each file's first header bytes and inflated length, for audits.

    One scan serves both kinds of files: of plain ones only the header leaves the JVM, and gzip files are inflated in a
    streaming pass. ``readable`` is false where a gzip stream is broken.
    """
    return describe(files.select(
        "path",
        F.substring("content", 1, IMAGES_HEADER).alias("content"),
        F.length("content").cast("bigint").alias("bytes"),
        F.when(F.col("path").endswith(".gz"), F.col("content")).alias("packed"),
    ).mapInArrow(_measured, HEADS_SCHEMA))


def word(offset: int, content: str = "content") -> F.Column:
    """The unsigned big-endian 32-bit word at byte ``offset``, null when the content is too short."""
    raw = F.substring(F.col(content), offset + 1, 4)
    value = F.conv(F.hex(raw), 16, 10).cast("bigint")
    return F.when(F.length(F.col(content)) >= offset + 4, value)


def headers(files: DataFrame) -> DataFrame:
    """One row per file: path, side, gzipped, magic, count, height, width and inflated ``bytes``."""
    return header_words(expand_heads(files))


def header_words(heads: DataFrame) -> DataFrame:
    """The header fields of described files whose ``content`` holds their first bytes.

    Every field is read from the file's own bytes whatever its magic; a field is null when the file is
    too short to hold it, and height and width are null for labels files.
    """
    images = F.col("side") == "images"
    return heads.select(
        "path", "shard", "side", "split", "gzipped", "readable",
        word(0).alias("magic"),
        word(4).alias("count"),
        F.when(images, word(8)).alias("height"),
        F.when(images, word(12)).alias("width"),
        "bytes",
    )


def magic_check(heads: DataFrame) -> DataFrame:
    """Per file: expected magic from its name, found magic, and ``ok`` / ``bad_magic`` / ``short_header``."""
    expected = F.when(F.col("side") == "labels", F.lit(LABELS_MAGIC)).when(
        F.col("side") == "images", F.lit(IMAGES_MAGIC))
    status = (
        F.when(F.col("found").isNull(), "short_header")
        .when(F.col("found") != F.col("expected"), "bad_magic")
        .otherwise("ok")
    )
    return (
        heads.select("path", expected.cast("bigint").alias("expected"), F.col("magic").alias("found"))
        .withColumn("status", status)
    )


def pair_headers(heads: DataFrame) -> DataFrame:
    """One row per shard with both files' header fields side by side (null for an absent side).

    A hash aggregate on the shard over header rows only: file contents never reach this shuffle.
    """
    lab = F.col("side") == "labels"
    img = F.col("side") == "images"

    def side_max(cond, c):
        return F.max(F.when(cond, F.col(c)))

    return heads.where(F.col("shard").isNotNull()).groupBy("shard").agg(
        F.first("split").alias("split"),
        F.max(lab.cast("int")).alias("has_labels"),
        F.max(img.cast("int")).alias("has_images"),
        side_max(lab, "magic").alias("labels_magic"),
        side_max(img, "magic").alias("images_magic"),
        side_max(lab, "count").alias("labels_count"),
        side_max(img, "count").alias("images_count"),
        side_max(img, "height").alias("height"),
        side_max(img, "width").alias("width"),
        side_max(lab, "bytes").alias("labels_bytes"),
        side_max(img, "bytes").alias("images_bytes"),
        side_max(lab, "gzipped").alias("labels_gzipped"),
        side_max(img, "gzipped").alias("images_gzipped"),
    )


def pair_check(pairs: DataFrame) -> DataFrame:
    """Per shard: both declared counts and ``missing`` / ``count_mismatch`` / ``ok``.

    Counts are compared whole, so 1 and 65537 differ.
    """
    status = (
        F.when(F.col("labels_count").isNull() | F.col("images_count").isNull(), "missing")
        .when(F.col("labels_count") != F.col("images_count"), "count_mismatch")
        .otherwise("ok")
    )
    return pairs.select("shard", "labels_count", "images_count", status.alias("status"))


def pair_status() -> F.Column:
    """The first failed check of a pair row from :func:`pair_headers`, or ``ok``."""
    missing = (F.col("has_labels") == 0) | (F.col("has_images") == 0)
    short = (F.coalesce(F.col("labels_bytes"), F.lit(0)) < LABELS_HEADER) | (
        F.coalesce(F.col("images_bytes"), F.lit(0)) < IMAGES_HEADER)
    magic = (F.col("labels_magic") != LABELS_MAGIC) | (F.col("images_magic") != IMAGES_MAGIC)
    # Header words of a damaged file can be huge: the product is null on overflow, never an error.
    size = F.try_multiply(F.try_multiply(F.col("images_count"), F.col("height")), F.col("width"))
    expected_images = IMAGES_HEADER + size
    length = ~F.coalesce(
        (F.col("labels_bytes") == LABELS_HEADER + F.col("labels_count"))
        & (F.col("images_bytes") == expected_images),
        F.lit(False),
    )
    return (
        F.when(missing, "missing_file")
        .when(short, "short_header")
        .when(magic, "bad_magic")
        .when(length, "bad_length")
        .when(F.col("labels_count") != F.col("images_count"), "count_mismatch")
        .otherwise("ok")
    )


def audit(pairs: DataFrame) -> DataFrame:
    """Per shard: split, both counts, image size, gzip flags and the pair's status (first failed check)."""
    return pairs.select(
        "shard", "split", "labels_count", "images_count", "height", "width",
        pair_status().alias("status"), "labels_gzipped", "images_gzipped",
    )


def read_records(shard: str, first: int, count: int, height: int | None, width: int | None,
                 labels: BinaryIO | None, images: BinaryIO | None, packed: bool = False) -> Iterator[pa.RecordBatch]:
    """``count`` records from streams that stand at record ``first``, in batches of bounded size.

    Labels are read as unsigned bytes (so byte 0xc8 is 200); pixels come in file order, as numbers or ``packed`` as they
    lie in the file. A side without a stream is null.
    """
    size = height * width if images else 0
    most = max(1, min(BATCH_RECORDS, CHUNK_BYTES // max(size, 1)))
    for at in range(first, first + count, most):
        n = min(most, first + count - at)
        label = height_ = width_ = pa.nulls(n, pa.int32())
        pixels = pa.nulls(n, pa.binary() if packed else pa.list_(pa.int32()))
        if labels:
            label = pa.array(np.frombuffer(_exactly(labels, n), "uint8").astype("int32"))
        if images:
            values = np.frombuffer(_exactly(images, n * size), "uint8")
            pixels = packed_rows(values.reshape(n, size)) if packed else pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype="int32") * size), pa.array(values.astype("int32")))
            height_, width_ = (pa.array(np.full(n, v, "int32")) for v in (height, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard] * n, pa.string()), pa.array(np.arange(at, at + n)), label, height_, width_, pixels],
            names=["shard", "image_id", "label", "height", "width", "pixels"])


def _exactly(stream: BinaryIO, size: int) -> bytes:
    """The next ``size`` bytes; an error if the stream ends before, as when a file changes during a job."""
    data = stream.read(size)
    while len(data) < size:
        more = stream.read(size - len(data))
        if not more:
            raise EOFError("an IDX file ended before its last record")
        data += more
    return data


def at_first_record(stream: BinaryIO, header: int) -> BinaryIO:
    """A gzip stream, inflated and moved behind the header."""
    inflated = gzip.GzipFile(fileobj=stream)
    _exactly(inflated, header)
    return inflated


def _decode_batches(batches: Iterator[pa.RecordBatch], packed: bool = False) -> Iterator[pa.RecordBatch]:
    """Turn chunk rows ``(shard, first_id, records, height, width, label_bytes, image_bytes)`` into records."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}

            def side(name: str, header: int) -> BinaryIO | None:
                data = row[f"{name}_bytes"]
                if data is None:
                    return None
                return at_first_record(BytesIO(data), header) if row[f"{name}_gzipped"] else BytesIO(data)

            yield from read_records(row["shard"], row["first_id"], row["records"], row["height"], row["width"],
                                    side("label", LABELS_HEADER), side("image", IMAGES_HEADER), packed)


def record_ranges(pairs: DataFrame, whole: F.Column) -> DataFrame:
    """``pairs(count, height, width, ...)`` once for each range of records: ``first_id`` and ``records``.

    A range holds about ``CHUNK_BYTES`` of pixels, except that a pair for which ``whole`` holds is one range.
    """
    size = F.greatest(F.col("height") * F.col("width"), F.lit(1))
    most = F.greatest(F.lit(1), F.floor(F.lit(CHUNK_BYTES) / size)).cast("bigint")
    step = F.when(whole, F.col("count")).otherwise(most)
    firsts = F.sequence(F.lit(0).cast("bigint"), F.col("count") - 1, step)
    return pairs.where(F.col("count") > 0).select("*", F.explode(firsts).alias("first_id")).withColumn(
        "records", F.least(step, F.col("count") - F.col("first_id")))


def valid_pairs(files: DataFrame, statuses: DataFrame, labels: bool = True, images: bool = True,
                max_records: int | None = None) -> DataFrame:
    """Shards with status ok, their record count and size, and the content of the requested sides as it lies there.

    With ``max_records`` only the first records of each pair are planned, so the rest is never cut, inflated or decoded.
    """
    out = limited(statuses.where(F.col("status") == "ok"), max_records).select("shard", "count", "height", "width")
    described = describe(files)
    for wanted, side, name in ((labels, "labels", "label"), (images, "images", "image")):
        if wanted:
            content = described.where(F.col("side") == side).select(
                "shard", F.col("content").alias(f"{name}_content"), F.col("gzipped").alias(f"{name}_gzipped"))
            out = out.join(content, "shard")
        else:
            out = out.withColumns({f"{name}_content": F.lit(None).cast("binary"), f"{name}_gzipped": F.lit(False)})
    return out


def limited(pairs: DataFrame, max_records: int | None) -> DataFrame:
    """Audited pairs with their ``count`` of records, at most ``max_records`` each, and whole-number sizes."""
    count = F.col("labels_count")
    if max_records is not None:
        count = F.least(count, F.lit(max(0, int(max_records))).cast("bigint"))
    return pairs.withColumns({"count": count, "height": F.col("height").cast("int"), "width": F.col("width").cast("int")})


def decode(pairs: DataFrame, packed: bool = False) -> DataFrame:
    """Records of the given valid pairs: ``shard, image_id, label, height, width, pixels``, which may be ``packed``.

    Plain files are cut into ranges of records in the JVM, which are dealt out over tasks as bytes, so one large pair is
    decoded by several of them. A gzip file can't be cut; its pair is one range, and its records are cut while the file
    is inflated.
    """
    gzipped = F.col("label_gzipped") | F.col("image_gzipped")

    def cut(name: str, header: int, size: F.Column) -> F.Column:
        content = F.col(f"{name}_content")
        part = F.substring(content, (header + 1 + F.col("first_id") * size).cast("int"),
                           (F.col("records") * size).cast("int"))
        return F.when(F.col(f"{name}_gzipped"), content).otherwise(part).alias(f"{name}_bytes")

    pixels = F.col("height") * F.col("width")
    chunks = record_ranges(pairs, gzipped).select(
        "shard", "first_id", "records", "height", "width", "label_gzipped", "image_gzipped",
        cut("label", LABELS_HEADER, F.lit(1)), cut("image", IMAGES_HEADER, pixels))
    schema = RECORD_SCHEMA.replace("array<int>", "binary") if packed else RECORD_SCHEMA
    return chunks.repartition("shard", "first_id").mapInArrow(lambda batches: _decode_batches(batches, packed), schema)


class IdxListing:
    """The IDX view of one file listing: headers, audits and decoded records, each a DataFrame.

    Built once per listing so every query over it shares the same plan fragments.
    """

    def __init__(self, files: DataFrame):
        self.files = files.select("path", "content")
        self.headers = headers(self.files)
        self.pairs = pair_headers(self.headers)
        self.audit = audit(self.pairs)

    def records(self, labels: bool = True, images: bool = True, statuses: DataFrame | None = None,
                max_records: int | None = None, packed: bool = False) -> DataFrame:
        """Decoded records of every ok pair (or of the ok pairs in ``statuses``), in file order per pair."""
        chosen = self.audit if statuses is None else statuses
        return decode(valid_pairs(self.files, chosen, labels, images, max_records), packed)
