"""Tokenising operators against the tokenizer libraries, on made-up texts with odd white space and signs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pixelframe.llm import byte_bpe, packing, pieces, token_counts, token_store

PARTS = [*"ab Zé'sß.,!\n\t 19", "  ", "\n\n", " \n", " ", "\x1f", "Σ", "İ", "é", "日本", "🙂", "'ll", "\r\n",
         "<|endoftext|>", " the", "ﬁ"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(0)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    texts += [None, "", "same words again", "same words again", "a long text " * 4000]
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def expected_ids(name, docs):
    tokenizer = Tokenizer.from_file(pieces.tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts_of(docs).items()}


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_byte_bpe_equals_tiktoken_and_inverts(docs):
    ranks = byte_bpe.read_ranks(pieces.tokenizer_file("byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                            mergeable_ranks={token: rank for rank, token in enumerate(ranks)})
    coded = docs.select("doc_id", byte_bpe.encode_bpe(F.col("text"), ranks).alias("coded"))
    texts = texts_of(docs)
    for row in coded.select("*", byte_bpe.decode_bpe(F.col("coded"), ranks).alias("back")).collect():
        assert ids(row.coded) == own.encode_ordinary(texts[row.doc_id])
        assert bytes(row.back) == texts[row.doc_id].encode()


def test_store_returns_what_was_written(spark, docs, tmp_path):
    token_store.write_token_store(docs, str(tmp_path / "store"), pieces.tokenizer_file("byte_bpe_50k.json"),
                                  segment_tokens=500)
    rows = {r.doc_id: r for r in token_store.read_token_store(spark, str(tmp_path / "store")).collect()}
    start = 0
    for doc_id, expected in sorted(expected_ids("byte_bpe_50k.json", docs).items()):
        assert (rows[doc_id].start, ids(rows[doc_id].ids)) == (start, expected)
        start += len(expected)


def test_segments_are_freed_once_their_documents_are_read():
    codes = token_store.DirectCodes.encode(np.arange(100_000, dtype="uint32"))
    segment = pa.record_batch([pa.array([v]) for v in (0, 0, [1, 2], [40_000, 100_000], codes)], names=[*"abcde"])
    tracemalloc.start()
    try:
        for found in token_store.stored_documents(iter([segment] * 50), {0: 7}):
            assert found["start"].to_pylist() == [7, 40_007] and ids(found["ids"][1].as_py())[0] == 40_000
        assert tracemalloc.get_traced_memory()[0] < 5 * 400_000
    finally:
        tracemalloc.stop()


def test_direct_codes_reach_any_token():
    values = np.random.default_rng(0).integers(0, 2**32, 3000, dtype="uint64") >> np.arange(3000, dtype="uint64") % 32
    values = values.astype("uint32")
    codes = token_store.DirectCodes(token_store.DirectCodes.encode(values))
    assert [codes[i] for i in range(len(values))] == values.tolist() == codes.all().tolist()
    assert token_store.DirectCodes(token_store.DirectCodes.encode(values[:0])).all().tolist() == []


def test_packing_keeps_every_token_once(spark, docs):
    found = packing.pack_documents(docs.repartition(3), pieces.tokenizer_file("word_bpe_49k.json"), window=256)
    rows = found.orderBy("doc_id", "start").collect()
    joined, sequences = {}, {}
    for r in rows:
        assert r.start == len(joined.setdefault(r.doc_id, [])) and r.length == len(ids(r.ids))
        joined[r.doc_id] += ids(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == expected_ids("word_bpe_49k.json", docs)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 256
    assert packing.pack_documents(docs.limit(0), pieces.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_counts_equal_a_unigram_tokenizer(docs):
    vocabulary = token_counts.read_vocabulary(pieces.tokenizer_file("piece_bpe_32k.model"))
    least = min(score for _, score in vocabulary)
    own = Tokenizer(models.Unigram([*vocabulary, ("<unk>", least)], unk_id=len(vocabulary), byte_fallback=False))
    own.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = texts_of(docs)
    for r in docs.select("doc_id", token_counts.count_tokens(F.col("text"), vocabulary).alias("n")).collect():
        assert r.n == len(own.encode(texts[r.doc_id]).ids), texts[r.doc_id][:80]


def test_equal_sums_give_the_longer_last_piece():
    count = token_counts.word_counter([("a", -1.0), ("b", -1.0), ("ab", -2.0)])
    assert (count("ab"), count("xxab"), count("")) == (1, 2, 0)


def test_remembered_pieces_stay_within_their_bound():
    with open(pieces.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = pieces.json_encoder(file.read())
    encoder.most_bytes = 40 << 20
    text = " ".join(f"w{i:x}" for i in range(600_000)) * 2
    (ids,) = encoder.encode(pa.array([text]))
    assert len(encoder.recent) + len(encoder.older) < 130_000
    assert encoder.encode(pa.array([text[-50_000:]]))[0].as_py()[-4_000:] == ids.as_py()[-4_000:]


def test_slices_follow_the_size_of_values():
    values = pa.array(["a" * n for n in (5, 5, 50, 1, 1, 1)] + [None])
    assert [len(part) for part in pieces.slices(values, values, 10)] == [1, 1, 5]
    assert pa.concat_arrays(list(pieces.slices(values, values, 10))).equals(values)
    assert [len(part) for part in pieces.slices(values[:0], values[:0])] == [0]
