"""Structured Streaming scoring: labelled images scored by one stored model as they arrive.

Replayed images (a repeated ``shard``, ``image_id``) are dropped with exact de-duplication state, so
late replays days after the first copy are still recognised and no image is dropped for being late.
Predictions are appended to a Parquet table partitioned by ``model_id`` through the file sink, whose
commit log makes each micro-batch land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelframe.functions import pixels as px
from pixelframe.operators import classifier as clf
from pixelframe.sources.tables import stream_path
from pixelframe.streaming.state import state_on_disk

IMAGE_SCHEMA = ("shard string, image_id bigint, split string, label int, height int, width int, "
                "pixels array<int>, captured_at timestamp, ingested_at timestamp")
PREDICTION_COLUMNS = ["model_id", "shard", "image_id", "label_index_prediction", "label_prediction", "confidence"]

PREDICTION_SCHEMA = ("model_id string, shard string, image_id bigint, label_index_prediction double, "
                     "label_prediction string, confidence double")


def image_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The labelled image table at ``source`` (a Parquet file or folder of files) read as a stream."""
    reader = spark.readStream.schema(IMAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(source))


def scored_stream(images: DataFrame, model: dict) -> DataFrame:
    """Usable images of the model's size, each key once, scored by ``model``."""
    rows = (
        images.where((F.col("height") == model["height"]) & (F.col("width") == model["width"])
                     & F.col("pixels").isNotNull() & px.has_shape())
        .select("shard", "image_id", "height", "width", "pixels")
        .dropDuplicates(["shard", "image_id"])
    )
    return clf.score_models(rows, [model])


def start_scoring(spark: SparkSession, source: str, model: dict, out: str, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending ``model``'s predictions for the images at ``source`` to the table at ``out``."""
    query = scored_stream(image_stream(spark, source, files_per_trigger), model)
    writer = (query.writeStream.format("parquet").outputMode("append").partitionBy("model_id")
              .option("path", out).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """The predictions appended so far (only committed batches are read, through the sink's log)."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(out).select(*PREDICTION_COLUMNS)
