"""Access to the Parquet tables a job reads: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``.

    Projections and filters applied to the result are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(path: str) -> str:
    """``path`` in a form the streaming file source accepts for a single-file table as well as a folder.

    The streaming source treats a plain path as a folder of files; written as a one-name glob it matches
    either the file itself or the folder, whichever ``path`` is.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"
