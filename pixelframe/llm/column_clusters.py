"""Centroid clustering of integer vectors whose dimensions are dealt out over tasks.

A vector table is cut twice: into blocks of rows, and each of these into blocks of columns. In every round a task
compares one column block with its slice of the centroids. The partial distances of a row block are added up by key,
which gives each vector's nearest centroid. Then every column block sums its vectors by centroid, and the sums of one
shard of dimensions give the new slice of the centroids. No task sees a whole vector or a whole centroid, so very long
vectors and many centroids fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.vectors import is_finite
from pixelframe.session import fresh_dir, read_table

#: Larger components could make a squared distance exceed 64 bits.
MOST = 1 << 27
_SIZES = ("int8", "int16", "int32", "int64")


def narrow(values: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them, which is what travels between tasks."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    return values.astype(next(t for t in _SIZES if np.iinfo(t).min <= low and high <= np.iinfo(t).max))


def partial_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    largest = max((int(np.abs(m).max()) for m in (block.astype("int64"), centroids) if m.size), default=0)
    # Products of small integers are exact in doubles, for which matrix products are much faster.
    kind = "float64" if largest ** 2 * max(block.shape[1], 1) < 1 << 50 else "int64"
    x, c = block.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype("int64")


def write_column_blocks(vectors: DataFrame, path: str, size: int, shard_size: int, block_rows: int) -> None:
    """Write ``vectors(id, vector)`` as rows ``(block, shard, ids, values)``: one matrix for each block and shard.

    ``values`` is a NumPy matrix as bytes with its ``kind``; ``ids`` lie beside the first shard only.
    """
    fields = pa.schema([("block", pa.int64()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("kind", pa.string()), ("values", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * 1_000_003
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                ids, rows = batch.slice(at, block_rows).columns
                matrix = narrow(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size))
                parts = [matrix[:, d:d + shard_size].tobytes() for d in range(0, size, shard_size)]
                yield pa.record_batch([
                    pa.array([number] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32()),
                    pa.array([ids.to_pylist()] + [None] * (len(parts) - 1), fields.field("ids").type),
                    pa.array([matrix.dtype.name] * len(parts)), pa.array(parts, pa.binary())], schema=fields)
                number += 1

    vectors.select("id", "vector").mapInArrow(
        cut, "block long, shard int, ids array<long>, kind string, values binary").write.parquet(path)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = 3, shard_size: int = 16,
                    block_rows: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(id, vector)``, integer vectors of one length, from the centroids ``start``.

    Each round gives every vector its nearest centroid (ties: the smaller number) and replaces every centroid that has
    vectors by their mean, rounded down; then vectors are assigned once more. Returns ``(id, cluster, distance)`` with
    squared Euclidean distances, and the final centroids. Repeated rows and ids count each; an empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "column-blocks")
    size = start.shape[1]
    write_column_blocks(vectors, f"{folder}/blocks", size, shard_size, block_rows)
    table = spark.read.parquet(f"{folder}/blocks")
    parts = max(spark.sparkContext.defaultParallelism, -(-table.count() // 64))

    def as_matrix(row) -> tuple[tuple[int, int], np.ndarray]:
        width = min(shard_size, size - row.shard * shard_size)
        return (row.block, row.shard), np.frombuffer(row["values"], row.kind).reshape(-1, width)

    # Dealt out once: in each round only distances and cluster numbers travel.
    blocks = (table.select("block", "shard", "kind", "values").rdd.map(as_matrix)
              .partitionBy(parts).persist(StorageLevel.MEMORY_AND_DISK))
    slices = {s: start[:, d:d + shard_size].astype("int64") for s, d in enumerate(range(0, size, shard_size))}

    def nearest(slices: dict[int, np.ndarray]):
        """``(block, (clusters, distances))`` for every row block."""
        def compared(item):
            (block, shard), matrix = item
            return block, narrow(partial_distances(matrix, slices[shard]))

        def chosen(distances: np.ndarray):
            clusters = distances.argmin(1)
            best = np.take_along_axis(distances, clusters[:, None], 1)[:, 0]
            return narrow(clusters), best.astype("int64")

        added = blocks.map(compared).reduceByKey(lambda a, b: narrow(np.add(a, b, dtype="int64")), parts)
        return added.mapValues(chosen)

    def updated(slices: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """The new slice of every shard."""
        def summed(item):
            (_, shard), (matrix, clusters) = item
            order = np.argsort(clusters, kind="stable")
            found, first = np.unique(clusters[order], return_index=True)
            sums = np.zeros(slices[shard].shape, "int64")
            sums[found] = np.add.reduceat(matrix[order], first, dtype="int64")
            return shard, (sums, np.bincount(clusters, minlength=len(sums)))

        def mean(item):
            shard, (sums, counts) = item
            return shard, np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], slices[shard])

        shards = range(len(slices))
        clusters = nearest(slices).flatMap(lambda item: [((item[0], s), item[1][0]) for s in shards])
        sums = blocks.join(clusters, parts).map(summed).reduceByKey(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), len(slices))
        return slices | dict(sums.map(mean).collect())

    try:
        for _ in range(rounds):
            slices = updated(slices)
        found = nearest(slices).map(lambda item: (
            item[0], item[1][0].astype("int32").tobytes(), item[1][1].tobytes()))
        spark.createDataFrame(found, "block long, clusters binary, distances binary").write.parquet(f"{folder}/found")
    finally:
        blocks.unpersist()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(*batch.columns):
                yield pa.record_batch([ids.values, pa.array(np.frombuffer(clusters.as_py(), "int32")),
                                       pa.array(np.frombuffer(distances.as_py(), "int64"))],
                                      names=["id", "cluster", "distance"])

    named = table.where("shard = 0").select("block", "ids").join(spark.read.parquet(f"{folder}/found"), "block")
    assigned = named.select("ids", "clusters", "distances").mapInArrow(rows, "id long, cluster int, distance long")
    return assigned, np.hstack([slices[s] for s in sorted(slices)])


def first_centroids(vectors: DataFrame, count: int, seed: int, size: int) -> np.ndarray:
    """``count`` vectors chosen by the SHA-256 of seed and id, in ascending order of that hash.

    Rows without an id can't be chosen. A table with fewer vectors gives fewer centroids.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.where("id is not null").orderBy(key, "vector").limit(count).collect()
    return np.array([row.vector for row in chosen], "int64").reshape(-1, size)


def scaled(vector: Column, factor: int = 64) -> Column:
    """Each component times ``factor``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def embedding_clusters(spark: SparkSession, folder: str, clusters: int = 16, size: int = 64,
                       rounds: int = 3) -> DataFrame:
    """The cluster of every embedding, its squared distance, and each cluster's inertia and centroid.

    Vectors of another length than ``size``, or with null, non-finite or enormous components, take no part.
    """
    whole = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    whole = whole.where(is_finite(F.col("vector")) & (F.size("vector") == size))
    vectors = whole.select("id", scaled(F.col("vector")).alias("vector")).where(
        F.forall("vector", lambda x: F.abs(x) <= MOST))
    start = first_centroids(vectors, clusters, 1, size)
    if not len(start):
        start = np.zeros((1, size), "int64")
    found, centroids = cluster_vectors(vectors, start, rounds)
    totals = {r.cluster: r.n for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each centroid, so this side's size follows from the parameter.
    about = spark.createDataFrame([(c, totals.get(c, 0), sum(totals.values()), d) for c, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
