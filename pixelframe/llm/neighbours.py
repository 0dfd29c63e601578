"""Approximate nearest neighbours with a hierarchical navigable small-world graph for each shard.

Distinct vectors are dealt to shards of bounded size by hash. A task builds the graph of a shard and stores it as
flat neighbour arrays; blocks of queries then search every shard, and the results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.vectors import (best_ids, hash_blocks, is_finite, matrix, merged, pair_blocks, without_copies)
from pixelframe.session import fresh_dir, read_table


class SmallWorldGraph:
    """A layered proximity graph over the rows of a matrix.

    Rows must be ordered so that each layer holds the first of them: ``layers[l]`` is an array with one line of
    neighbours for each row of layer ``l``, filled up with -1. Row 0 is in every layer and starts every search.
    """

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers
        self.squares = np.einsum("ij,ij->i", points, points)

    @staticmethod
    def layer_sizes(rows: int, links: int) -> list[int]:
        """Each layer holds one in ``links`` rows of the one below."""
        sizes = [rows]
        while sizes[-1] > links:
            sizes.append(sizes[-1] // links)
        return sizes

    @classmethod
    def build(cls, points: np.ndarray, links: int, beam: int) -> SmallWorldGraph:
        """Insert the rows one after another, linking each to diverse near rows found by a search."""
        sizes = cls.layer_sizes(len(points), links)
        graph = cls(points, [np.full((n, links * (2 if layer == 0 else 1)), -1, "int32")
                             for layer, n in enumerate(sizes)])
        for row in range(1, len(points)):
            start = [(graph._distances(points[row], [0])[0], 0)]
            for layer in reversed(range(len(sizes))):
                inside = row < sizes[layer]
                start = graph._walk(points[row], start, beam if inside else 1, layer)
                if inside:
                    near = graph._diverse(start, links)
                    graph.layers[layer][row, :len(near)] = near
                    for other in near:
                        graph._link(other, row, layer)
        return graph

    def _distances(self, point: np.ndarray, rows) -> list[float]:
        """Squared distances up to the same constant for all rows."""
        return (self.squares[rows] - 2 * (self.points[rows] @ point)).tolist()

    def _walk(self, point: np.ndarray, start: list[tuple[float, int]], beam: int, layer: int
              ) -> list[tuple[float, int]]:
        """The ``beam`` nearest rows that a best-first walk through ``layer`` meets, nearest first."""
        links = self.layers[layer]
        seen = np.zeros(len(links), bool)
        seen[[row for _, row in start]] = True
        ahead, best = list(start), [(-d, row) for d, row in start]
        heapify(ahead)
        heapify(best)
        while ahead:
            distance, row = heappop(ahead)
            if distance > -best[0][0] and len(best) >= beam:
                break
            near = links[row]
            near = near[near >= 0]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            for d, other in zip(self._distances(point, near), near.tolist()):
                if len(best) < beam:
                    heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heappop(best)
                    heappush(best, (-d, other))
                else:
                    continue
                heappush(ahead, (d, other))
        return sorted((-d, row) for d, row in best)

    def _diverse(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` rows, nearest first, each nearer to the new row than to any row taken before it."""
        rows = [row for _, row in near]
        points, squares = self.points[rows], self.squares[rows]
        between = squares[:, None] - 2 * (points @ points.T)  # distances without the square of the column's row
        taken: list[int] = []
        closest = np.full(len(rows), np.inf)
        for i, (distance, row) in enumerate(near):
            if distance < closest[i]:
                taken.append(row)
                if len(taken) == most:
                    break
                closest = np.minimum(closest, between[:, i] - squares + squares[i])
        return taken

    def _link(self, row: int, new: int, layer: int) -> None:
        line = self.layers[layer][row]
        free = np.flatnonzero(line < 0)
        if len(free):
            line[free[0]] = new
            return
        rows = [*line.tolist(), new]
        near = self._diverse(sorted(zip(self._distances(self.points[row], rows), rows)), len(line))
        line[:] = -1
        line[:len(near)] = near

    def search(self, point: np.ndarray, beam: int) -> np.ndarray:
        """The rows met that are nearest to ``point``, at most ``beam`` of them."""
        start = [(self._distances(point, [0])[0], 0)]
        for layer in reversed(range(len(self.layers))):
            start = self._walk(point, start, beam if layer == 0 else 1, layer)
        return np.array([row for _, row in start])


def build_index(vectors: DataFrame, path: str, copies: int, shard_rows: int = 4096, links: int = 16,
                beam: int = 80) -> int:
    """Write an index over ``vectors(id, vector)`` to ``path`` and return its number of shards.

    A row holds a shard: its distinct vectors, the ``copies`` smallest ids of each, and the graph's neighbour
    arrays one after another, lowest layer first.
    """
    spark = vectors.sparkSession
    without_copies(vectors, copies).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    shards, count = hash_blocks(distinct, F.element_at("ids", 1), distinct.count(), shard_rows, "index_block")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows")[i].values
                # A fixed order keeps a repeated task's graph the same; hashing has already mixed the rows.
                rows = rows.take(pa.array(np.argsort([ids[0].as_py() for ids in rows.field("ids")])))
                points = matrix(rows, "float32")
                order = np.random.default_rng(0).permutation(len(rows))
                graph = SmallWorldGraph.build(points[order], links, beam)
                flat = np.concatenate([layer.ravel() for layer in graph.layers]).astype("<i4")
                yield pa.record_batch({
                    "index_block": batch.column("index_block").slice(i, 1).cast(pa.int64()),
                    "size": batch.column("size").slice(i, 1),
                    "ids": pa.array([rows.field("ids").take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                    "points": pa.array([points[order].astype("<f4").tobytes()], pa.binary()),
                    "neighbours": pa.array([flat.tobytes()], pa.binary()),
                })

    schema = "index_block long, size int, ids array<array<long>>, points binary, neighbours binary"
    shards.repartition(min(count, 2000), "index_block").mapInArrow(build, schema).write.parquet(f"{path}/shards")
    return count


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = 4096, links: int = 16, beam: int = 80,
                       search_beam: int = 128) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``queries`` has the columns of ``vectors``; a query never finds its own id. Ranks start at 1 with the nearest,
    and ties go to the smaller id. The search is approximate: ``search_beam`` trades time for recall, while
    distances are exact in double precision. Vectors that are null, empty or zero, or hold a null or non-finite
    component, take no part, nor do rows without an id; only vectors of one length are compared.
    """
    spark = vectors.sparkSession

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    path = fresh_dir(spark, "neighbours")
    shards = build_index(valid(vectors), path, k + 1, shard_rows, links, beam)
    asked = valid(queries)
    blocks, count = hash_blocks(asked, F.col("id"), asked.count(), 512, "query_block")
    pairs = pair_blocks(blocks, count, spark.read.parquet(f"{path}/shards"), shards)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = batch.column("rows")[i].values
                ids = batch.column("ids")[i].as_py()
                points = np.frombuffer(batch.column("points")[i].as_py(), "<f4").reshape(len(ids), -1)
                flat = np.frombuffer(batch.column("neighbours")[i].as_py(), "<i4")
                layers, at = [], 0
                for layer, n in enumerate(SmallWorldGraph.layer_sizes(len(ids), links)):
                    width = links * (2 if layer == 0 else 1)
                    layers.append(flat[at:at + n * width].reshape(n, width))
                    at += n * width
                graph = SmallWorldGraph(points, layers)
                found = []
                for query_id, query in zip(asked.field("id").to_pylist(), matrix(asked, "float64")):
                    rows = graph.search(query.astype("float32"), max(search_beam, k + 1))
                    exact = np.sqrt(((points[rows].astype("float64") - query) ** 2).sum(1))
                    found += [(query_id, vec_id, score) for score, vec_id in best_ids(rows, exact, ids, k + 1)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*found), (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = pairs.select("rows", "ids", "points", "neighbours").mapInArrow(
        search, "query_id long, vec_id long, score double")
    return merged(found, k, F.col("score").asc())


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all embeddings."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), 10)
