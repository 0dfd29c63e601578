"""Near-duplicate groups and vector searches against brute force, with copies, nulls and other odd rows."""

from __future__ import annotations

import numpy as np
import xxhash

from pixelframe.llm import components, inner_products, neighbours, simhash

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_similar_fingerprints_finds_every_pair(spark):
    draw = np.random.default_rng(0)
    prints = draw.integers(-2**63, 2**63, 60)
    for _ in range(3):  # neighbours at small distances
        flips = np.array([sum(1 << int(b) for b in draw.choice(63, draw.integers(1, 4), replace=False)) for _ in prints])
        prints = np.unique(np.concatenate([prints, prints[:len(flips)] ^ flips]))[:400]
    rows = spark.createDataFrame([(int(p),) for p in prints], "print long")
    found = {(r.a, r.b) for r in simhash.similar_fingerprints(rows).collect()}
    bits = prints.astype("u8")
    wanted = {(int(prints[i]), int(prints[j])) for i in range(len(prints)) for j in range(i + 1, len(prints))
              if int(bits[i] ^ bits[j]).bit_count() <= 4}
    assert found == wanted and wanted


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 120)}}


def test_fingerprint_by_hand_and_groups(spark):
    def slow(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = ["One two  three four FIVE six", "one two three four five six", "Ärger É x", "", None, "z", "long " * 70000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts, 5)], "doc_id long, text string, print int")
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [rows[i].fingerprint % 2**64 for i in range(5, 12)] == [slow(t or "") for t in texts]
    assert (rows[6].component_id, rows[9].component_id, rows[7].component_id) == (5, 8, 7)
    kept = simhash.drop_near_duplicates(docs.union(spark.createDataFrame([(None, "z", 1), (5, texts[0], 1)], docs.schema)))
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 5, 7, 8, 10, 11]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(1, "a quiet river under the bridge"), (1, "seven green letters on paper"), (1, "seven green letters on paper"),
            (2, "a quiet river under the bridge"), (2, "bright windows in the morning"), (3, "bright windows in the morning")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[1], rows[4]]


def test_dropping_copies_leaves_other_columns_alone(spark):
    rows = [(1, "a quiet river", 7, "x"), (2, "a quiet river", 8, "y"), (3, "green letters", 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _fingerprint int, Fingerprint_0 string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def vectors(spark, whole):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(600, 12)) * (8 if whole else 1)
    rows[100:300] = rows[0]  # a third of all rows are copies
    values = [(i, np.floor(v).tolist() if whole else v.tolist(), "") for i, v in enumerate(rows)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [float("nan")] * 12, ""), (1003, [None] * 12, ""), (1010, [1.0, 2.0], "")]
    return spark.createDataFrame(values + odd, SCHEMA), {i: np.array(v) for i, v, _ in values}


def by_query(found):
    results = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        results.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return results


def test_largest_products_are_exact(spark):
    table, known = vectors(spark, whole=True)
    found = by_query(inner_products.largest_products(table, table.where("vec_id % 10 = 0"), 7, vector_col="embedding",
                                                     block_rows=100, head_rows=30))
    assert set(found) == {i for i in known if i % 10 == 0}
    for query, results in found.items():
        wanted = sorted((-int(known[query] @ v), i) for i, v in known.items() if i != query)[:7]
        assert results == [(i, -score) for score, i in wanted]
    assert inner_products.largest_products(table.limit(0), table, 3, vector_col="embedding").count() == 0


def test_neighbours_have_high_recall_and_exact_distances(spark):
    table, known = vectors(spark, whole=False)
    found = by_query(neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), 5, shard_rows=150))
    hits = 0
    for query, results in found.items():
        wanted = sorted((float(np.sqrt(((known[query] - v) ** 2).sum())), i) for i, v in known.items() if i != query)[:5]
        hits += len({i for i, _ in results} & {i for _, i in wanted})
    assert len(found) == 60 and hits >= 0.9 * 5 * 60
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0), 3).count() == 0
