"""Structured Streaming ingest of IDX files as they land.

The stream is grouped by shard. A file that lands alone waits in the query's state, which lies in RocksDB and is part of
the checkpoint. When its partner lands, both leave the state as a pair, and the pair goes to the idempotent batch ingest
(:mod:`pixelframe.sources.ingest`), which writes ok pairs once and quarantines the rest. So the stream holds undecided
files only, however many have landed. A batch that is replayed after a stop gives the same pairs, which the ingest
recognises, so nothing lands twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pixelframe.sources import idx
from pixelframe.sources import ingest
from pixelframe.sources.tables import stream_path
from pixelframe.streaming.state import state_on_disk

log = logging.getLogger("pixelframe")

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
WAITING_SCHEMA = "side string, path string, content binary"


def file_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The IDX file listing at ``source`` (a Parquet file or folder of files) read as a stream."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(source))


def match_partners(key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Both files of a shard once they have landed; a file without its partner waits in the state.

    If a side lands again while it waits, the first file counts.
    """
    files = {}
    if state.exists:
        side, path, content = state.get
        files[side] = (path, content)
    for part in landed:
        for side, path, content in zip(part["side"], part["path"], part["content"]):
            files.setdefault(side, (path, content))
    if len(files) == 2:
        if state.exists:
            state.remove()
        yield pd.DataFrame(list(files.values()), columns=["path", "content"])
    else:
        ((side, waiting),) = files.items()
        state.update((side, *waiting))


def complete_pairs(files: DataFrame) -> DataFrame:
    """The files of a stream, given out pair by pair as soon as both sides have landed."""
    known = idx.describe(files.select("path", "content")).where(F.col("shard").isNotNull())
    return known.select("shard", "side", "path", "content").groupBy("shard").applyInPandasWithState(
        match_partners, "path string, content binary", WAITING_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def ingest_batch(out: str):
    """The foreachBatch function: hand a batch's pairs to the batch ingest."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the ingest reads its files more than once
        try:
            if not batch.isEmpty():
                ingest.ingest(batch.sparkSession, batch, out)
        finally:
            batch.unpersist()

    return run


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the files at ``source`` into the image table at ``out``."""
    pairs = complete_pairs(file_stream(spark, source, files_per_trigger))
    writer = pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.foreachBatch(ingest_batch(out)).start()


def pending(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Shards with a file that still waits for its partner, read from the stream's state: ``missing_file``."""
    try:
        waiting = spark.read.format("statestore").load(checkpoint).select(F.col("key.shard").alias("shard"))
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":  # no batch has run yet
            raise
        waiting = spark.createDataFrame([], "shard string")
    split = F.substring_index(F.substring_index("shard", "/", -1), "-", 1)
    undecided = waiting.join(ingest.decided(spark, out).select("shard"), "shard", "left_anti")
    return undecided.select("shard", split.alias("split"), F.lit("missing_file").alias("status"))


def report_pending(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Write the pending shards beside the table, where :func:`ingest.quarantine` lists them, and log their number."""
    pending(spark, out, checkpoint).write.mode("overwrite").parquet(f"{out}/pending")
    log.warning("%s shards still miss a file", spark.read.parquet(f"{out}/pending").count())
