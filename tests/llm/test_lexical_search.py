"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pixelframe.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, most=20):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c, n in counted:
            m = 75 + 25 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve", "ß", "日本語", "x"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "--", "\u00a0"]) for w in rng.choices(words, weights, k=n))
    docs = [(i, text(int(rng.paretovariate(0.9) * 8) % 4000)) for i in range(3000)]
    docs += [(10_000 + i, "The same W1 w2 text w300") for i in range(50)]  # ties
    docs += [(20_000, None), (20_001, ""), (20_002, " .,;"), (20_003, "w5 " * 40_000)]
    rng.shuffle(docs)
    items = [(i, text(rng.randint(1, 60))) for i in range(30)]
    items += [(100, "the same text"), (101, None), (102, "unknownword"), (103, "w1 w1 w1 W2"), (103, "w1 w1 w1 W2")]
    return docs, items


@pytest.mark.parametrize("segment_terms, parts, block_queries", [(3_000_000, 1, 500), (5_000, 3, 10)])
def test_results_equal_a_plain_search(spark, tmp_path, corpus, segment_terms, parts, block_queries):
    docs, items = corpus
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, term string")
    ls.write_index(table.repartition(parts), f"{tmp_path}/index", segment_terms=segment_terms)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ls.search_index(spark, f"{tmp_path}/index", queries, block_queries=block_queries)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items)


def test_bounds_spare_blocks(corpus):
    """Once good results are known, blocks of common terms stay compressed."""
    import pyarrow as pa

    docs = [(i, "rare common" if i < 30 else "common " * (1 + i % 7) + "filler " * 20) for i in range(40_000)]
    builder = ls.SegmentBuilder(0)
    builder.add(pa.array([i for i, _ in docs]), pa.array([t for _, t in docs]))
    rows = builder.rows().to_pylist()
    lengths = np.frombuffer(rows[0]["blocks"], "<i4").astype("int64")
    norm = lambda n: 75 + 25 * n * len(docs) // lengths.sum()
    lists = {r["term"]: ls.PostingList(r["blocks"], r["postings"], norm(lengths), norm) for r in rows[1:]}
    found = ls.best_documents([(8000, lists["rare"]), (10, lists["common"])], np.arange(len(docs)), 20)
    assert [doc for _, doc in found] == list(range(20))
    assert len(lists["common"].known) < 20 < len(lists["common"].blocks)


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 21, 2 ** 31 - 1, 5])
    data, sizes = ls.pack_numbers(values)
    assert sizes.sum() == len(data)
    assert ls.unpack_numbers(data).tolist() == values.tolist()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert ls.benchmark_matches(spark, str(tmp_path)).collect() == []


def test_documents_without_an_id_are_found(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b"), (4, "a"), (4, "b c")], "doc_id long, text string")
    ls.write_index(docs, f"{tmp_path}/index")
    got = ls.search_index(spark, f"{tmp_path}/index", spark.createDataFrame([(1, "b")], "item_id long, text string"))
    assert [(r.rank, r.doc_id) for r in got.orderBy("rank").collect()] == [(1, None), (2, 4)]
