"""Clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from pixelframe.llm import column_clusters as cc

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, size, rounds):
    """{id: (cluster, distance)}, and the centroids, by the obvious loop."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]
    for turn in range(rounds + 1):
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances)))
        if turn < rounds:
            for c in range(len(centroids)):
                own = [v for (_, v), f in zip(kept, found) if f[1] == c]
                if own:
                    centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return found, centroids


@pytest.mark.parametrize("size, shard", [(6, 4), (5, 1), (3, 16)])
def test_clusters_equal_a_plain_version(spark, tmp_path, size, shard, monkeypatch):
    rng = random.Random(size)
    rows = [(i, [rng.gauss(0, 0.5) for _ in range(size)], "x") for i in range(300)]
    rows += [(i, [0.25] * size, "x") for i in range(300, 500)]  # copies
    rows += [(900, None, "x"), (901, [0.1] * (size + 1), "x"), (902, [float("nan")] * size, "x"), (903, [], "x"),
             (904, [None] * size, "x"), (905, [float("inf")] * size, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.cluster) for r in table.collect()]
    monkeypatch.setattr(cc.cluster_vectors, "__defaults__", (3, shard, 32))
    got = cc.embedding_clusters(spark, str(tmp_path), clusters=4, size=size).collect()
    found, centroids = plain_clusters(rows, 4, size, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(found)
    for row in got:
        assert row.cluster_inertia == sum(d for _, c, d in found if c == row.cluster)
        assert row.inertia == sum(d for _, _, d in found)
        text = ",".join(map(str, centroids[row.cluster]))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_few_vectors_and_none(spark, tmp_path):
    for name, rows in {"none": [], "two": [(1, [0.5, 0.5], "a"), (1, [0.5, 0.5], "a"), (None, [0.1, 9.0], "b")]}.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = cc.embedding_clusters(spark, f"{tmp_path}/{name}", clusters=3, size=2).collect()
        assert len(got) == len(rows)


def test_partial_distances_stay_exact_for_large_numbers():
    import numpy as np

    block, centroids = np.array([[cc.MOST, -cc.MOST, 3]]), np.array([[-cc.MOST, cc.MOST, 1]])
    assert cc.partial_distances(block, centroids).tolist() == [[2 * (2 * cc.MOST) ** 2 + 4]]
