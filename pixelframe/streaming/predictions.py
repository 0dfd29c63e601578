"""Structured Streaming over the prediction log: hourly accuracy windows and live confusion matrices.

Both queries keep their progress and state in a checkpoint folder, so a stopped query restarted on the
same folder resumes where it stopped and counts nothing twice. Results are small (one row per model and
hour, or per model, label and predicted class); each micro-batch rewrites the whole result table from
the query's complete output, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelframe.operators import metrics
from pixelframe.sources.tables import stream_path
from pixelframe.streaming.state import state_on_disk

# Rows may be logged this long after they were scored and still count in their window.
LATENESS = "5 days"
WINDOW = "1 hour"
LOG_SCHEMA = ("prediction_id bigint, model_id string, shard string, image_id bigint, label string, "
              "label_prediction string, probability array<double>, scored_at timestamp")


def log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The prediction log at ``source`` (a Parquet file or folder of files) read as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(source))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def accuracy_windows(log: DataFrame) -> DataFrame:
    """Rows, correct rows and accuracy per model and UTC hour of ``scored_at``, retries counted once.

    The watermark lets rows arrive up to :data:`LATENESS` after the latest scoring time seen and still
    update their window, while retry keys older than that are dropped from the de-duplication state.
    """
    rows = (
        log.where(F.col("label").isNotNull())
        .select("prediction_id", "model_id", "label", "label_prediction", "scored_at")
        .withWatermark("scored_at", LATENESS)
        .dropDuplicatesWithinWatermark(["prediction_id"])
    )
    return (
        rows.groupBy("model_id", F.window("scored_at", WINDOW).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(metrics.correct_flag()).alias("correct"))
        .select("model_id", F.col("w.start").alias("window_start"), "rows", "correct")
    )


def start_accuracy_windows(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the hourly accuracy query; its complete output is written to ``out`` after each batch."""
    query = accuracy_windows(log_stream(spark, source, files_per_trigger))
    writer = query.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.foreachBatch(_overwrite(out)).start()


def read_accuracy_windows(spark: SparkSession, out: str) -> DataFrame:
    table = spark.read.parquet(out)
    return table.select(
        "model_id", "window_start", F.col("rows").cast("long").alias("rows"),
        F.col("correct").cast("long").alias("correct"),
        (F.lit(100.0) * F.col("correct") / F.col("rows")).alias("accuracy"),
    )


def confusion_cells(log: DataFrame, classes=metrics.DIGITS) -> DataFrame:
    """Counts per model, true label and predicted class (null when the prediction is not a class).

    Rows without a label are left out. Retries are dropped on ``prediction_id`` with exact state, since
    a copy may arrive in any later batch; the state store keeps those keys partitioned across executors.
    """
    classes = [str(c) for c in classes]
    rows = (log.where(F.col("label").isNotNull())
            .select("prediction_id", "model_id", "label", "label_prediction")
            .dropDuplicates(["prediction_id"]))
    cell = F.when(F.col("label_prediction").isin(classes), F.col("label_prediction"))
    return rows.groupBy("model_id", "label", cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))


def start_confusion_matrix(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the confusion-count query; its complete output is written to ``out`` after each batch."""
    query = confusion_cells(log_stream(spark, source, files_per_trigger))
    writer = query.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.foreachBatch(_overwrite(out)).start()


def read_confusion_matrix(spark: SparkSession, out: str, classes=metrics.DIGITS) -> DataFrame:
    """The dense per-model confusion matrix from the counts written by :func:`start_confusion_matrix`."""
    classes = [str(c) for c in classes]
    cells = spark.read.parquet(out)
    pivoted = cells.groupBy("model_id", "label").pivot("cell", classes).agg(F.sum("n"))
    return pivoted.select("model_id", "label", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c)
                                                 for c in classes])
