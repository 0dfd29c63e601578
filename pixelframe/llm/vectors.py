"""Helpers for searches in vector tables: valid vectors, copies, and blocks of bounded size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def without_copies(vectors: DataFrame, keep: int) -> DataFrame:
    """Distinct ``vector`` values of ``vectors(id, vector)`` with the ``keep`` smallest ids of each as ``ids``.

    Equal vectors have equal scores and ties go to the smaller id, so a search for fewer than ``keep`` results
    needs no further ids. Each task drops the others before the shuffle, so one very common vector stays cheap.
    """
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = vectors.withColumn("rank", rank).where(F.col("rank") <= keep)
    return few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def in_blocks(rows: DataFrame, block: Column, name: str) -> DataFrame:
    """Rows gathered into one row for each block number and vector length: ``(name, size, rows)``."""
    return rows.groupBy(block.alias(name), F.size("vector").alias("size")).agg(
        F.collect_list(F.struct(*rows.columns)).alias("rows"))


def hash_blocks(rows: DataFrame, key: Column, total: int, most: int, name: str) -> tuple[DataFrame, int]:
    """``rows``, ``total`` in number, in blocks of about ``most`` by the hash of ``key``; and the block count."""
    count = max(1, math.ceil(total / most))
    return in_blocks(rows, F.pmod(F.xxhash64(key), F.lit(count)), name), count


def pair_blocks(queries: DataFrame, query_blocks: int, index: DataFrame, index_blocks: int) -> DataFrame:
    """Every block of ``queries(query_block, size, ...)`` beside every block of ``index(index_block, size, ...)``.

    Only blocks of one vector length meet. The pairs are dealt out evenly over as many partitions as there are
    pairs, at most 2,000.
    """
    tasks = min(query_blocks * index_blocks, 2000)
    keys = ["query_block", "index_block", "size"]
    queries = queries.withColumn("index_block", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1))))
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = queries.withColumns({k: F.col(k).cast("long") for k in keys}).repartition(tasks, *keys)
    index = index.withColumns({k: F.col(k).cast("long") for k in keys}).repartition(tasks, *keys)
    return queries.join(index, keys)


def matrix(rows: pa.StructArray, dtype: str) -> np.ndarray:
    """The ``vector`` field of a block's rows as a matrix."""
    return rows.field("vector").flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(rows), -1)


def best_ids(found: np.ndarray, scores: np.ndarray, ids: list[list[int]], most: int) -> list[tuple[float, int]]:
    """The ``most`` best of found rows as ``(score, id)``: lowest scores first, ties by smaller id."""
    pairs = [(s, i) for row, s in zip(found.tolist(), scores.tolist()) for i in ids[row][:most]]
    return sorted(pairs)[:most]


def merged(found: DataFrame, most: int, order: Column) -> DataFrame:
    """The ``most`` best rows of ``found(query_id, vec_id, score)`` for each query, without the query itself."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return (found.where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= most)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
