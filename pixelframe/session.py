"""Session helpers: the shared work folder, fresh run folders and run timing."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pixelframe.sources.tables import read_table

__all__ = ["read_table", "shared_dir", "fresh_dir", "timed"]

log = logging.getLogger("pixelframe")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs write their tables, models and streaming checkpoints below it, so every executor sees them and
    a lost executor never takes written results with it. Only a local-mode session with no setting
    gets a folder of its own, since there the local disk is shared by every task.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="pixelframe-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/pixelframe/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def timed(what: str):
    """Log the wall-clock time of a block, e.g. a fit or a scoring pass."""
    start = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s took %.3f s", what, time.perf_counter() - start)
