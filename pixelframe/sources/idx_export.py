"""Writing labelled images as IDX file pairs that any number of tasks prepare.

The images are sorted over the whole cluster. Each task writes the labels and pixels of its part of the order to files of
its own, batch by batch. Then one task for each final file writes the header, whose count is the sum over the parts, and
copies the parts behind it as a stream. So no task holds a file, and the order holds across all of them.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.sources import idx
from pixelframe.sources.idx_folder import open_store

COPY_BYTES = 8 << 20
_PART = pa.schema([("split", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("part", pa.int32()),
                   ("records", pa.int64()), ("location", pa.string())])


def _write_parts(folder: str):
    """The task function: its images, in order, as files of raw labels and pixels for each split and size."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        # A repeated attempt writes files of its own, and only a finished one reports them.
        mine = f"{folder}/{task.partitionId()}-{task.taskAttemptId()}"
        store, inner = open_store(mine)
        store.create_dir(inner)
        group, records, files, last, number = None, 0, [], None, 0

        def finished() -> Iterator[pa.RecordBatch]:
            for file in files:
                file.close()
            if group:
                row = (*group, task.partitionId(), records, f"{mine}/{number}")
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _PART)], schema=_PART)

        for batch in batches:
            sizes = zip(*(batch.column(c).to_pylist() for c in ("split", "height", "width")))
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("shard", "image_id"))))
            for found, places in groupby(enumerate(sizes), lambda x: x[1]):
                if found != group:
                    yield from finished()
                    group, records, last, number = found, 0, None, number + 1
                    files = [store.open_output_stream(f"{inner}/{number}.{side}", compression=None)
                             for side in ("labels", "images")]
                new = []
                for i, _ in places:  # replayed rows follow their first copy
                    if keys[i] != last:
                        new.append(i)
                        last = keys[i]
                rows = batch.take(pa.array(new, pa.int64()))
                records += len(new)
                files[0].write(rows.column("label").to_numpy(zero_copy_only=False).astype("uint8").tobytes())
                files[1].write(rows.column("pixels").flatten().to_numpy(zero_copy_only=False).astype("uint8").tobytes())
        yield from finished()

    return write


def _join_parts(out: str):
    """The task function: write each final file from its parts, replacing an earlier one in a single step."""
    fields = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = sum(part["records"] for part in row["parts"])
                if row["side"] == "labels":
                    suffix, header = idx.LABELS_SUFFIX, struct.pack(">2I", idx.LABELS_MAGIC, records)
                else:
                    suffix = idx.IMAGES_SUFFIX
                    header = struct.pack(">4I", idx.IMAGES_MAGIC, records, row["height"], row["width"])
                path = f"{row['height']}x{row['width']}/{row['split']}{suffix}"
                store, inner = open_store(f"{out}/{path}")
                store.create_dir(inner.rpartition("/")[0])
                own = f"{inner}.{TaskContext.get().taskAttemptId()}"
                digest, size = hashlib.sha256(header), len(header)
                with store.open_output_stream(own, compression=None) as file:
                    file.write(header)
                    for part in row["parts"]:
                        source, at = open_store(f"{part['location']}.{row['side']}")
                        with source.open_input_stream(at, compression=None) as data:
                            while chunk := data.read(COPY_BYTES):
                                file.write(chunk)
                                digest.update(chunk)
                                size += len(chunk)
                store.move(own, inner)
                done = (path, records, size, digest.hexdigest())
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(done, fields)], schema=fields)

    return join


def export_images(images: DataFrame, out: str, scratch: str) -> DataFrame:
    """Write ``images`` as ``<height>x<width>/<split>-...-ubyte`` file pairs below ``out`` and describe the files.

    Records are ordered by shard and image id, and a repeated key counts once. Labels and pixels must be bytes. The tasks'
    parts lie in the new folder ``scratch`` until the end. Returns each file's path, records, length and SHA-256.
    """
    spark, order = images.sparkSession, ["split", "height", "width", "shard", "image_id"]
    rows = images.select(*order, "label", "pixels").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(_write_parts(f"{scratch}/parts"), "split string, height int, width int, part int, records long, "
                                                      "location string").write.parquet(f"{scratch}/list")
    parts = spark.read.parquet(f"{scratch}/list").groupBy("split", "height", "width").agg(
        F.sort_array(F.collect_list(F.struct("part", "location", "records"))).alias("parts"))
    files = parts.select("*", F.explode(F.array(F.lit("labels"), F.lit("images"))).alias("side"))
    # A task for each file; there are as many as splits and sizes.
    written = files.repartition(max(1, 2 * parts.count())).mapInArrow(
        _join_parts(out), "path string, records long, bytes long, sha256 string").collect()
    store, inner = open_store(scratch)
    if written:
        store.delete_dir(inner)
    return spark.createDataFrame(written, "path string, records long, bytes long, sha256 string")
