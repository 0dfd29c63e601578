"""From raw documents to packed training sequences, one written table after another.

Bad and toxic documents go, one document of each near-duplicate group stays, personal data is masked, and what
remains is tokenised and packed. Every stage works on all documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.packing import pack_documents
from pixelframe.llm.pieces import tokenizer_file
from pixelframe.llm.private_data import mask_private_data
from pixelframe.llm.quality import THRESHOLD, fit_quality, held_out, quality_score
from pixelframe.llm.simhash import drop_near_duplicates
from pixelframe.llm.toxicity import fit_toxicity, toxic_spans
from pixelframe.session import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learned from the labels, counts as good."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    model = fit_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity field, learned from the labels, doesn't count as toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    model = fit_toxicity(docs, labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")))
    return docs.where(toxic_spans(F.col("text"), model)["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over 4 words are linked by at most 4 bits."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced by its kind."""
    masked = docs.withColumn("text", mask_private_data(F.col("text")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 4,096; see :func:`pixelframe.llm.packing.pack_documents`."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces.

    Each stage's result is written below the shared folder and read again, so a failure costs one stage at most.
    """
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
