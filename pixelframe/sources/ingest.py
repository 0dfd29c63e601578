"""Idempotent ingest of landed IDX pairs into an image table partitioned by split.

Layout below the table folder ``out``:

* ``runs/<run>/split=<split>/`` – the records decoded by one run, written by one Spark job;
* ``decided/run=<run>/`` – one row per shard the run decided: ``shard``, ``split``, ``status``;
* ``commits/`` – one single-row file per finished run, written last. The table is the union of the run folders
  named here. A run that stopped earlier, even amid its shard list, is ignored and its shards are redone.

A rerun over the same or a longer listing audits every pair but decodes only shards not yet decided, so
each shard lands exactly once and never in part. Pairs with another status than ``ok`` are decided as
well and form the quarantine with their status, except pairs missing a file: they are listed in
``pending/`` by the latest run and stay undecided, so a later run ingests them once the partner lands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pixelframe.sources import idx

TABLE_COLUMNS = ["shard", "split", "image_id", "label", "height", "width", "pixels"]
RUN_SCHEMA = ("shard string, image_id bigint, label int, height int, width int, pixels array<int>, "
              "run string, split string")
DECIDED_SCHEMA = "shard string, split string, status string, run string"


def decided(spark: SparkSession, out: str) -> DataFrame:
    """Shards already decided under ``out`` (empty before the first run)."""
    try:
        commits = spark.read.schema("run string").parquet(f"{out}/commits")
        lists = spark.read.schema(DECIDED_SCHEMA).parquet(f"{out}/decided")
        return lists.join(commits, "run", "left_semi").select("shard", "split", "status", "run")
    except AnalysisException:
        return spark.createDataFrame([], DECIDED_SCHEMA)


def ingest(spark: SparkSession, files: DataFrame, out: str, pairs: DataFrame | None = None) -> str:
    """Decode the ok pairs of ``files`` not yet decided under ``out`` and commit them; returns the run id.

    ``pairs`` limits the run to those audited pairs (rows of the audit); by default every pair of the
    listing is audited. The run's shard list is written first, so the records and the commit record
    name exactly the same shards even if the listing grows meanwhile.
    """
    listing = idx.IdxListing(files)
    audit = listing.audit if pairs is None else pairs
    todo = audit.join(decided(spark, out).select("shard"), "shard", "left_anti")
    run = uuid.uuid4().hex
    staged = f"{out}/staging/{run}"
    todo.write.mode("overwrite").parquet(staged)
    chosen = spark.read.parquet(staged)
    records = listing.records(statuses=chosen.where(F.col("status") == "ok"))
    split = F.substring_index(F.substring_index("shard", "/", -1), "-", 1)
    (records.withColumn("split", split).select(*TABLE_COLUMNS).write.mode("overwrite").partitionBy("split")
     .parquet(f"{out}/runs/run={run}"))
    (chosen.where(F.col("status") != "missing_file").select("shard", "split", "status")
     .write.parquet(f"{out}/decided/run={run}"))
    (chosen.where(F.col("status") == "missing_file").select("shard", "split", "status")
     .write.mode("overwrite").parquet(f"{out}/pending"))
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{out}/commits")
    return run


def read_table(spark: SparkSession, out: str) -> DataFrame:
    """The ingested image table: the records of every committed run under ``out``.

    Run folders are partitions of one table; the semi join with the commit record prunes them to the
    committed runs at planning time, so an interrupted run's files are never read.
    """
    committed = decided(spark, out).select("run").distinct()
    try:
        runs = spark.read.schema(RUN_SCHEMA).parquet(f"{out}/runs")
    except AnalysisException:
        runs = spark.createDataFrame([], RUN_SCHEMA)
    return runs.join(committed, "run", "left_semi").select(*TABLE_COLUMNS)


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Decided pairs that failed their audit, and pairs still missing a file as of the last run."""
    failed = decided(spark, out).where(F.col("status") != "ok").select("shard", "split", "status")
    try:
        waiting = spark.read.parquet(f"{out}/pending")
    except AnalysisException:
        waiting = spark.createDataFrame([], "shard string, split string, status string")
    return failed.unionByName(waiting)
