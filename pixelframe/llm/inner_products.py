"""Exact search for the largest inner products, pruned by vector length and partial sums.

Vectors are processed by descending length. A rotation by the singular vectors of the table puts most of each
inner product into the first coordinates, so a partial sum plus the Cauchy-Schwarz bound on the rest soon shows
that a vector can't reach a query's results. What remains gets its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.vectors import (best_ids, hash_blocks, in_blocks, is_finite, matrix, merged, pair_blocks,
                                     without_copies)
from pixelframe.session import fresh_dir, read_table

SLACK = 1e-6  # rounding errors of the rotation, relative to the product of lengths


def singular_rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of the table's vectors of length ``size``, from sums made in each task."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, size)
            total += part.T @ part
        yield pa.record_batch({"at": pa.array(np.arange(size * size)), "value": pa.array(total.ravel())})

    sums = (vectors.where(F.size("vector") == size).select("vector").mapInArrow(squares, "at long, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas())
    if not len(sums):
        return np.eye(size)
    return np.linalg.eigh(sums["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def surviving_products(queries: np.ndarray, floors: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
                       steps: tuple[int, ...] = (8, 24)) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``vectors`` that may reach some query's floor, and their inner products with all queries.

    ``vectors`` are sorted by descending length. Components are whole numbers, so the products are exact.
    """
    a, b = queries @ rotation, vectors @ rotation
    a_length, b_length = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    floors = floors - SLACK * (1 + a_length * b_length.max(initial=0))
    # The first vector that is too short for every query ends the block.
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.where(floors <= 0, 0, floors / a_length).min()
    rows = np.arange(np.searchsorted(-b_length, -shortest, side="right"))
    b, partial, done = b[rows], np.zeros((len(a), len(rows))), 0
    for step in steps:
        if step >= a.shape[1]:
            break
        partial += a[:, done:step] @ b[:, done:step].T
        rest = np.linalg.norm(a[:, step:], axis=1)[:, None] * np.linalg.norm(b[:, step:], axis=1)
        alive = (partial + rest >= floors[:, None]).any(0)
        rows, b, partial, done = rows[alive], b[alive], partial[:, alive], step
    return rows, queries @ vectors[rows].T


def largest_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                     vector_col: str = "vector", block_rows: int = 4096, head_rows: int = 2048) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    Both tables hold vectors of whole numbers in an array column; a query never finds its own id. Ranks start
    at 1 with the largest product, and ties go to the smaller id. The ``head_rows`` longest vectors, which reach
    every task, give each query its first floor. Vectors that are null or empty or hold a null or non-finite
    component take no part, nor do rows without an id; only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "inner-products")

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")))

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # Many vectors have one length; a fraction by hash spreads them over blocks and keeps the order of lengths.
    spread = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(1_000_003)) / 1_000_004
    without_copies(valid(vectors), k + 1).withColumn("length", square + spread).write.parquet(path)
    distinct = spark.read.parquet(path)
    total = distinct.count()
    cuts = [at / total for at in range(block_rows, total, block_rows)]
    edges = distinct.approxQuantile("length", cuts, 0.001) if cuts else []
    block = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge > F.col("length"))) if edges else F.lit(0)
    index = in_blocks(distinct, block, "index_block")

    heads, rotations = {}, {}
    for row in distinct.select(F.size("vector").alias("size")).distinct().collect():
        own = distinct.where(F.size("vector") == row.size)
        longest = own.orderBy(F.desc("length")).limit(head_rows).select("vector").collect()
        heads[row.size] = np.array([r.vector for r in longest])
        rotations[row.size] = singular_rotation(own, row.size)

    asked = valid(queries)
    blocks, count = hash_blocks(asked, F.col("id"), asked.count(), 256, "query_block")
    pairs = pair_blocks(blocks.withColumnRenamed("rows", "queries"), count, index, len(edges) + 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, rows = batch.column("queries")[i].values, batch.column("rows")[i].values
                rows = rows.take(pa.array(np.argsort(-rows.field("length").to_numpy(), kind="stable")))
                points, wanted = matrix(rows, "float64"), matrix(asked, "float64")
                ids, size = rows.field("ids").to_pylist(), points.shape[1]
                first = np.sort(wanted @ heads[size].T, axis=1)
                floors = first[:, -k - 1] if first.shape[1] > k else np.full(len(wanted), -np.inf)
                reached, products = surviving_products(wanted, floors, points, rotations[size])
                found = []
                for query_id, floor, scores in zip(asked.field("id").to_pylist(), floors, products):
                    own = np.flatnonzero(scores >= floor)
                    if len(own) > k + 1:
                        own = own[scores[own] >= np.partition(scores[own], -k - 1)[-k - 1]]
                    best = best_ids(reached[own], -scores[own], ids, k + 1)
                    found += [(query_id, vec_id, -int(score)) for score, vec_id in best]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                                      names=["query_id", "vec_id", "score"])

    found = pairs.select("queries", "rows").mapInArrow(search, "query_id long, vec_id long, score long")
    return merged(found, k, F.col("score").desc())


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all embeddings.

    Each component is first turned into the whole number ``floor(64 * x)``.
    """
    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * 64)

    embeddings = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    embeddings = embeddings.select("vec_id", F.transform("embedding", whole).alias("vector"))
    return largest_products(embeddings, embeddings.where("vec_id % 20 = 0"), 20)
