"""A token-id store with directly addressable codes: any token can be read without decoding a block.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of every id, level 1 the second
chunk of those ids that have one, and so on. A bitmap for each level marks the ids that continue, and a rank
directory counts the marks before each run of 512 bits, so the place of an id's next chunk follows from one
directory entry and a few bytes of the bitmap.

The store is a Parquet folder. A row is a segment: consecutive documents with their ids in one code block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import forget_encoders, json_encoder, kept_encoder, slices, tokenizer_file
from pixelframe.session import fresh_dir, read_table

RANK_BYTES = 64  # bitmap bytes for each entry of a rank directory
_ONES = np.array([bin(b).count("1") for b in range(256)], "uint8")


class DirectCodes:
    """Ids in directly addressable codes, read from the bytes that :meth:`encode` returns."""

    def __init__(self, data: bytes):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        (self.size,) = struct.unpack_from("<Q", data)
        at, n = 8, self.size
        while n:
            marks = -(-n // 8)
            chunks = np.frombuffer(data, "uint8", n, at)
            bitmap = np.frombuffer(data, "uint8", marks, at + n)
            ranks = np.frombuffer(data, "<u4", -(-marks // RANK_BYTES) + 1, at + n + marks)
            self.levels.append((chunks, bitmap, ranks))
            at += n + marks + ranks.nbytes
            n = int(ranks[-1])

    @staticmethod
    def encode(ids: np.ndarray) -> bytes:
        """The codes of unsigned 32-bit ``ids``: their number, then chunks, bitmap and ranks of each level."""
        parts, rest = [struct.pack("<Q", len(ids))], ids
        while len(rest):
            more = rest > 255
            bitmap = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(_ONES[bitmap], np.arange(0, len(bitmap), RANK_BYTES), dtype="uint32")
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
            parts += [(rest & 255).astype("uint8").tobytes(), bitmap.tobytes(), ranks.tobytes()]
            rest = rest[more] >> 8
        return b"".join(parts)

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, from one chunk of each level it reaches."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = shift = 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[i]) << shift
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            first = byte // RANK_BYTES
            before = int(_ONES[bitmap[first * RANK_BYTES:byte]].sum())
            i = int(ranks[first]) + before + int(_ONES[bitmap[byte] & (1 << bit) - 1])
            shift += 8
        return value

    def all(self) -> np.ndarray:
        """Every id in order, as unsigned 32-bit integers."""
        values = np.zeros(0, "uint32")
        for chunks, bitmap, _ in reversed(self.levels):
            own = chunks.astype("uint32")
            own[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)] |= values << 8
            values = own
        return values


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text", segment_tokens: int = 1 << 18) -> None:
    """Tokenise ``docs`` in ascending order of id and write the token ids to a new store at ``path``.

    ``tokenizer`` is the path of a BPE tokenizer's JSON file; ``end_id`` follows each document. Null and empty
    texts hold the end id alone, a null id comes first, and rows that repeat an id are all kept. A segment ends
    with the document that fills ``segment_tokens``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = int(end_id).to_bytes(4, "little")
    fields = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("codes", pa.binary())])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = kept_encoder(json_encoder, definition), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        texts: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            ends = list(accumulate(len(t) // 4 for t in texts))
            codes = DirectCodes.encode(np.frombuffer(b"".join(texts), "<u4"))
            return pa.record_batch([pa.array([v], f.type) for v, f in
                                    zip((part, start, doc_ids, ends, codes), fields)], schema=fields)

        for batch in (part for whole in batches for part in slices(whole, whole[1])):
            for doc_id, ids in zip(batch[0].to_pylist(), encoder.encode(batch[1])):
                doc_ids.append(doc_id)
                texts.append(ids.as_py() + end)
                size += len(texts[-1]) // 4
                if size >= segment_tokens:
                    yield segment()
                    start, size, doc_ids, texts = start + size, 0, [], []
        if texts:
            yield segment()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = "part int, start long, doc_ids array<long>, ends array<long>, codes binary"
    ordered.mapInArrow(segments, schema).write.option("compression", "zstd").parquet(path)


def stored_documents(segments: Iterator[pa.RecordBatch], before: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The documents of each segment ``(part, start, doc_ids, ends, codes)``; ``before`` has the ids ahead of each part."""
    for batch in segments:
        for part, start, doc_ids, ends, codes in zip(*batch.columns):
            places = np.concatenate([[0], ends.values.to_numpy()])
            # All ids go to Arrow as one buffer. It never frees a memoryview whose slices it was given as values.
            ids = pa.py_buffer(DirectCodes(codes.as_py()).all().astype("<u4", copy=False))
            offsets = pa.py_buffer((4 * places).astype("int32"))
            yield pa.record_batch([
                doc_ids.values,
                pa.array(before[part.as_py()] + start.as_py() + places[:-1]),
                pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets, ids]),
            ], names=["doc_id", "start", "ids"])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian 32-bit integers. Only a token total for each written partition passes through
    the driver.
    """
    store = spark.read.parquet(path)
    totals = (store.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("n"))
              .orderBy("part").collect())
    before = dict(zip((r.part for r in totals), accumulate((r.n for r in totals), initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        return stored_documents(batches, before)

    return store.select("part", "start", "doc_ids", "ends", "codes").mapInArrow(
        documents, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to a store and return, read back from it, each document's place,
    token count and a checksum of its ids."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), path,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
