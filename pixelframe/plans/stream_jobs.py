"""Ingest and streaming jobs over the given tables.

Each job runs its query to the end of the input (``availableNow``) with a fresh output and checkpoint
folder below the shared folder, then returns the result table. Pass ``out`` and ``checkpoint`` to keep
a query's folders across runs: a rerun then resumes from the checkpoint and adds only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelframe.plans.classifier_jobs import DEFAULT_MODEL, stored_model
from pixelframe.session import fresh_dir
from pixelframe.sources import ingest
from pixelframe.sources.tables import read_table
from pixelframe.streaming import idx_ingest as idx_stream
from pixelframe.streaming import predictions as log_streams
from pixelframe.streaming import scoring


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = fresh_dir(spark, name) if out is None or checkpoint is None else None
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def idx_ingest_to_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every landed IDX pair and write the ok ones once into an image table by split.

    Rerunning with the same ``out`` skips shards already decided; invalid pairs are quarantined
    (:func:`pixelframe.sources.ingest.quarantine`).
    """
    out = out or fresh_dir(spark, "idx_ingest_to_table")
    ingest.ingest(spark, read_table(spark, folder, "idx_files"), out)
    return ingest.read_table(spark, out)


def stream_idx_ingest(spark: SparkSession, folder: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Ingest the IDX file listing as a stream, deciding each pair once both of its files have landed.

    Shards that still miss a file at the end are reported with the invalid ones by
    :func:`pixelframe.sources.ingest.quarantine`.
    """
    out, checkpoint = _folders(spark, "stream_idx_ingest", out, checkpoint)
    _run(idx_stream.start_ingest(spark, _table(folder, "idx_files"), out, checkpoint))
    idx_stream.report_pending(spark, out, checkpoint)
    return ingest.read_table(spark, out)


def stream_accuracy_windows(spark: SparkSession, folder: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Each model's hourly accuracy from the prediction log read as a stream."""
    out, checkpoint = _folders(spark, "stream_accuracy_windows", out, checkpoint)
    _run(log_streams.start_accuracy_windows(spark, _table(folder, "predictions"), out, checkpoint))
    return log_streams.read_accuracy_windows(spark, out)


def stream_confusion_matrix(spark: SparkSession, folder: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Each model's confusion matrix kept up to date from the prediction log read as a stream."""
    out, checkpoint = _folders(spark, "stream_confusion_matrix", out, checkpoint)
    _run(log_streams.start_confusion_matrix(spark, _table(folder, "predictions"), out, checkpoint))
    return log_streams.read_confusion_matrix(spark, out)


def stream_score_images(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Score the labelled images as a stream with one stored model, appending to a predictions table."""
    model = stored_model(spark, folder, model_id)
    out, checkpoint = _folders(spark, "stream_score_images", out, checkpoint)
    _run(scoring.start_scoring(spark, _table(folder, "labelled_images"), model, out, checkpoint))
    return scoring.read_predictions(spark, out)
