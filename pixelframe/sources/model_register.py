"""The classifier in current use, kept with its predecessors in one shared folder.

Each promoted model is saved to a folder of its own and then named by a new record in the list of promotions. The latest
record decides, so a job that stops at any point leaves the model before it in use.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pixelframe.operators import classifier as clf
from pixelframe.sources.ledger import add_record, read_records


def promote(spark: SparkSession, register: str, pipeline: PipelineModel, model_id: str | None = None) -> int:
    """Make ``pipeline`` the current model of ``register`` and return the number of this promotion."""
    name = uuid.uuid4().hex
    clf.save(pipeline, f"{register}/models/{name}")
    return add_record(spark, f"{register}/promotions",
                      lambda number: {"number": number, "model_id": model_id, "name": name})


def current_model(spark: SparkSession, register: str) -> PipelineModel:
    """The model promoted last; a register without any is an error."""
    promotions = read_records(spark, f"{register}/promotions", "number bigint, model_id string, name string")
    latest = promotions.orderBy("number", ascending=False).first()
    if latest is None:
        raise LookupError(f"no model was promoted in {register}")
    return clf.load(f"{register}/models/{latest.name}")
