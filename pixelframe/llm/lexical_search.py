"""Ranked lexical search over whole document tables with an inverted index and Block-Max MaxScore.

The index is a Parquet folder. Every task turns its documents into segments. A segment holds a posting list for each
of its terms, cut into blocks of compressed postings; the highest frequency and the shortest document of each block
stand outside the compressed bytes, so a bound on the scores within a block is known without reading it.

A search goes through the segments on their own. Lists whose summed bounds can't reach the worst of the best results
so far are non-essential: they can't make a document a result on their own. Only the other lists are read in full.
The documents found there meet the blocks of the non-essential lists from the highest bound to the lowest, and drop out
as soon as the bounds say that they can't win. The best results of all segments are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelframe.session import fresh_dir, read_table

#: Byte by byte: letters A-Z become small, other ASCII signs than letters and digits become spaces, the rest stays.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
BLOCK = 128  # postings in a block
NO_ID = -1 << 63  # stands for a null document id during a search
_BLOCK = np.dtype([("before", "<i4"), ("last", "<i4"), ("max_tf", "<i4"), ("min_length", "<i4"), ("end", "<i4")])
_LISTS = pa.schema([("segment", pa.int64()), ("term", pa.string()), ("documents", pa.int64()), ("terms", pa.int64()),
                    ("blocks", pa.binary()), ("postings", pa.binary()), ("doc_ids", pa.list_(pa.int64()))])
_LISTS_SQL = ("segment long, term string, documents long, terms long, blocks binary, postings binary, "
              "doc_ids array<long>")


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts, and for each the position of its text.

    A term is a run of ASCII letters and digits and any characters beyond ASCII, with A-Z in lower case.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(_PLAIN)) if data else data
    words = pc.split_pattern(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], 0, texts.offset), " ")
    places = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    terms = words.flatten()
    real = pc.greater(pc.binary_length(terms), 0)
    return places[real.to_numpy(zero_copy_only=False)], terms.filter(real)


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of 0 or more as bytes of 7 bits each, and the number of bytes of each."""
    sizes = 1 + sum((values >> shift > 0).astype("int64") for shift in (7, 14, 21, 28))
    first = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), "uint8")
    for i in range(int(sizes.max(initial=0))):
        has = sizes > i
        out[first[has] + i] = values[has] >> 7 * i & 127 | (sizes[has] > i + 1) << 7
    return out, sizes


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_numbers` packed."""
    last = np.flatnonzero(data < 128)
    if len(last) == len(data):
        return data.astype("int64")
    first = np.concatenate([[0], last[:-1] + 1])
    shift = 7 * (np.arange(len(data)) - np.repeat(first, last - first + 1))
    return np.add.reduceat((data & 127).astype("int64") << shift, first)


class SegmentBuilder:
    """Collects documents and turns them into the rows of one segment."""

    def __init__(self, segment: int):
        self.segment = segment
        self.doc_ids: list = []
        self.lengths: list[np.ndarray] = []
        self.found: list[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        places, terms = split_terms(texts)
        coded = terms.dictionary_encode()
        known = max(len(coded.dictionary), 1)
        keys, counts = np.unique(places * known + coded.indices.to_numpy(), return_counts=True)
        self.found.append((pa.DictionaryArray.from_arrays(pa.array((keys % known).astype("int32")), coded.dictionary),
                           keys // known + len(self.doc_ids), counts))
        self.lengths.append(np.bincount(places, minlength=len(texts)))
        self.doc_ids += doc_ids.to_pylist()
        self.size += len(terms)

    def rows(self) -> pa.RecordBatch:
        """A row with the documents of the segment, then one for each term in order."""
        lengths = np.concatenate(self.lengths)
        coded = pa.chunked_array([f[0] for f in self.found]).unify_dictionaries()
        names = coded.chunk(0).dictionary
        order = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(order), "int64")
        rank[order] = np.arange(len(order))
        term = rank[np.concatenate([c.indices.to_numpy() for c in coded.chunks])]
        by_term = np.argsort(term, kind="stable")
        term = term[by_term]
        doc = np.concatenate([f[1] for f in self.found])[by_term]
        tf = np.concatenate([f[2] for f in self.found])[by_term]

        starts = np.flatnonzero(np.diff(term, prepend=-1))
        sizes = np.diff(starts, append=len(term))
        place = np.arange(len(term)) - np.repeat(starts, sizes)
        heads = np.flatnonzero(place % BLOCK == 0)
        before = np.where(place == 0, -1, np.roll(doc, 1))
        packed, used = pack_numbers(np.stack([doc - before - 1, tf - 1], 1).ravel())
        blocks = np.zeros(len(heads), _BLOCK)
        ends = np.append(heads[1:], len(term))
        blocks["before"], blocks["last"] = before[heads], doc[ends - 1]
        if len(heads):
            blocks["max_tf"] = np.maximum.reduceat(tf, heads)
            blocks["min_length"] = np.minimum.reduceat(lengths[doc], heads)
        bytes_before = np.concatenate([[0], np.cumsum(used)])[::2]
        n_blocks = -(-sizes // BLOCK)
        blocks["end"] = bytes_before[ends] - np.repeat(bytes_before[starts], n_blocks)

        def binary(data: np.ndarray, offsets: np.ndarray, first: bytes) -> pa.Array:
            offsets = np.concatenate([[0], offsets + len(first)]).astype("int32")
            return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
                None, pa.py_buffer(offsets), pa.py_buffer(first + data.tobytes())])

        count = len(starts)
        return pa.record_batch([
            pa.array(np.full(count + 1, self.segment)),
            pa.concat_arrays([pa.array([""], names.type), names.take(pa.array(order))]).cast(pa.string()),
            pa.array(np.concatenate([[np.count_nonzero(lengths)], sizes])),
            pa.array(np.concatenate([[lengths.sum()], np.add.reduceat(tf, starts) if count else []]).astype("int64")),
            binary(blocks, np.concatenate([[0], np.cumsum(n_blocks)]) * _BLOCK.itemsize, lengths.astype("<i4").tobytes()),
            binary(packed, np.append(bytes_before[starts], len(packed)), b""),
            pa.array([self.doc_ids] + [None] * count, pa.list_(pa.int64()))], schema=_LISTS)


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                segment_terms: int = 3_000_000) -> None:
    """Write an inverted index of all terms of ``docs`` to a new folder.

    A segment is closed with the document that fills ``segment_terms``. Null and empty texts have no terms. Rows that
    repeat an id, or have none, are documents of their own; other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        builder = SegmentBuilder(number)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                builder.add(*batch.slice(at, 1000).columns)
                if builder.size >= segment_terms:
                    yield from parts(builder.rows())
                    number += 1
                    builder = SegmentBuilder(number)
        if builder.doc_ids:
            yield from parts(builder.rows())

    def parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (rows.slice(at, 20_000) for at in range(0, rows.num_rows, 20_000))

    docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        segments, _LISTS_SQL).write.parquet(path)


class PostingList:
    """One term's postings in a segment. Blocks are decompressed when they are first needed."""

    def __init__(self, blocks: bytes, postings: bytes, norms: np.ndarray, norm_of_length):
        self.blocks = np.frombuffer(blocks, _BLOCK)
        self.data = np.frombuffer(postings, "uint8")
        self.norms = norms
        self.bounds = part_score(self.blocks["max_tf"].astype("int64"),
                                 norm_of_length(self.blocks["min_length"].astype("int64")))
        self.bound = int(self.bounds.max())
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of block ``i`` and their scores for this term without its weight."""
        if i not in self.known:
            start = self.blocks["end"][i - 1] if i else 0
            gaps, tf = unpack_numbers(self.data[start:self.blocks["end"][i]]).reshape(-1, 2).T
            docs = np.cumsum(gaps + 1) + self.blocks["before"][i]
            self.known[i] = docs, part_score(tf + 1, self.norms[docs])
        return self.known[i]

    def within(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents from ``first`` to before ``end`` with their scores."""
        low = int(np.searchsorted(self.blocks["last"], first))
        high = int(np.searchsorted(self.blocks["before"], end - 1))
        if low >= high:
            return np.zeros(0, "int64"), np.zeros(0, "int64")
        docs, scores = (np.concatenate(x) for x in zip(*map(self.block, range(low, high))))
        cut = slice(*np.searchsorted(docs, [first, end]))
        return docs[cut], scores[cut]


def part_score(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score before its weight: higher for more occurrences and for shorter documents."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


def best_documents(lists: list[tuple[int, PostingList]], doc_ids: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The ``most`` best ``(score, doc_id)`` of one segment for the weighted posting lists of a query."""
    lists = sorted((x for x in lists if x[0] > 0), key=lambda x: x[0] * x[1].bound)
    # reach[i]: the most that the i lists of lowest bounds can give together.
    reach = np.concatenate([[0], np.cumsum([w * p.bound for w, p in lists])]).astype("int64")
    scores = ids = np.zeros(0, "int64")
    least, first, step = 1, 0, 1024
    while first < len(doc_ids):
        end = min(first + step, len(doc_ids))
        essential = int(np.searchsorted(reach, least)) - 1  # the lists before this one can't reach the least score
        total = np.zeros(end - first, "int64")
        for weight, postings in lists[essential:]:
            docs, parts = postings.within(first, end)
            total[docs - first] += weight * parts
        left = np.flatnonzero((total > 0) & (total + reach[essential] >= least))
        total = total[left]
        for i in range(essential - 1, -1, -1):
            weight, postings = lists[i]
            if not len(left):
                break
            docs = left + first
            at = np.searchsorted(postings.blocks["last"], docs)
            inside = at < len(postings.blocks)
            inside[inside] = postings.blocks["before"][at[inside]] < docs[inside]
            bound = np.zeros(len(docs), "int64")
            bound[inside] = weight * postings.bounds[at[inside]]
            stays = total + bound + reach[i] >= least
            left, total, docs, at, inside = left[stays], total[stays], docs[stays], at[stays], inside[stays]
            for block in np.unique(at[inside]):
                members = np.flatnonzero(inside & (at == block))
                found, parts = postings.block(int(block))
                place = np.minimum(np.searchsorted(found, docs[members]), len(found) - 1)
                total[members] += np.where(found[place] == docs[members], weight * parts[place], 0)
        stays = total >= least
        scores = np.concatenate([scores, total[stays]])
        ids = np.concatenate([ids, doc_ids[left[stays] + first]])
        order = np.lexsort((ids, -scores))[:most]
        scores, ids = scores[order], ids[order]
        if len(scores) == most:
            least = int(scores[-1])
        first, step = end, step * 2
    return list(zip(scores.tolist(), ids.tolist()))


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item_id, term, n)``: how often each term occurs in each query. Repeated rows count once."""
    fields = pa.schema([("item_id", pa.int64()), ("term", pa.string())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, terms = split_terms(batch[1])
            yield pa.record_batch([batch[0].take(pa.array(places)), terms], schema=fields)

    rows = queries.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).distinct()
    return rows.mapInArrow(split, "item_id long, term string").groupBy("item_id", "term").agg(F.count("*").alias("n"))


def term_weight(documents: int, containing: Column) -> Column:
    """The weight of a term by the number of documents that hold it, in thousandths."""
    return F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * containing + 1))).cast("long")


def numbers(count: int) -> Column:
    """The whole numbers from 0 to before ``count`` as an array."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search_index(spark: SparkSession, path: str, queries: DataFrame, most: int = 20, id_col: str = "item_id",
                 text_col: str = "text", block_queries: int = 500, salts: int = 64) -> DataFrame:
    """The ``most`` best documents of an index for each query: ``(item_id, rank, doc_id, score)``.

    Scores follow BM25 with term saturation 1.2 and length weight 0.25, in whole numbers. Equal scores come by
    ascending document id; a score of 0 is no result. Different texts under one query id form one query; queries
    without terms have no results. Queries are dealt out in blocks of about ``block_queries``, and each task searches
    one segment for one block.
    """
    index = spark.read.parquet(path)
    about = index.where("term = ''").agg(F.sum("documents"), F.sum("terms")).first()
    documents, terms = (int(x or 0) for x in about)
    wanted = query_terms(queries, id_col, text_col)
    count = max(1, -(-wanted.select("item_id").distinct().count() // block_queries))
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(count)))

    # A common term has a list in every segment, so the join keys carry a part of the segment's hash.
    salt = F.pmod(F.xxhash64("segment"), F.lit(salts))
    salted = wanted.select("part", "term").distinct().withColumn("salt", F.explode(numbers(salts)))
    lists = index.where("term <> ''").withColumn("salt", salt).join(salted, ["term", "salt"])
    containing = index.where("term <> ''").groupBy("term").agg(F.sum("documents").alias("df"))
    weighted = wanted.join(containing, "term").select(
        "part", "item_id", "term", (F.col("n") * term_weight(documents, F.col("df"))).alias("weight"))
    asked = weighted.groupBy("part", "item_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    # Each segment's document row goes to every block of queries, and so does each query to every segment.
    heads = index.where("term = ''").withColumn("part", F.explode(numbers(count)))
    columns = ["segment", "part", "term", "blocks", "postings", "doc_ids"]
    rows = heads.select(columns).unionByName(lists.select(columns))
    asked = asked.join(heads.select("segment", "part"), "part").select("segment", "part", "item_id", "terms", "weights")

    def norm_of_length(lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * documents // max(terms, 1)

    fields = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(segment: pa.Table, asked: pa.Table) -> pa.Table:
        lists, found = {}, []
        names = segment["term"].to_pylist()
        if names and asked.num_rows:
            head = names.index("")
            norms = norm_of_length(np.frombuffer(segment["blocks"][head].as_py(), "<i4").astype("int64"))
            doc_ids = segment["doc_ids"][head].values.fill_null(NO_ID).to_numpy()
            for i, term in enumerate(names):
                if term:
                    lists[term] = PostingList(segment["blocks"][i].as_py(), segment["postings"][i].as_py(), norms,
                                              norm_of_length)
        for item, terms_, weights in zip(*(asked[c].to_pylist() for c in ("item_id", "terms", "weights"))):
            own = [(weight, lists[term]) for term, weight in zip(terms_, weights) if term in lists]
            found += [(item, doc, score) for score, doc in best_documents(own, doc_ids, most)] if own else []
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] if found else [[], [], []], schema=fields)

    keys = ["segment", "part"]
    found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and find for each benchmark item the 20 that resemble it most."""
    path = fresh_dir(spark, "lexical-index")
    write_index(read_table(spark, folder, "documents"), path)
    return search_index(spark, path, read_table(spark, folder, "benchmark"))
