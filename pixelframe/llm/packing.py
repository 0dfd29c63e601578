"""Packing tokenised documents into sequences of one length with the sum-of-squares rule.

Whole windows are cut from long documents. What remains of each document goes, as it arrives, to the fill
level that keeps the sum of squared window counts over all levels smallest, which steers windows towards
levels that later documents can complete. A level array holds the counts. Each task packs its own documents,
so nothing is shuffled, and its memory is bounded by the number of windows it may hold open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import json_encoder, kept_encoder, slices, tokenizer_file
from pixelframe.session import read_table

WINDOW = 4096
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class SumOfSquaresPacker:
    """Places pieces of documents into windows; finished windows collect in ``rows``.

    A piece is ``(doc_id, start, ids, doc_tokens)`` with ids as little-endian 32-bit integers.
    """

    def __init__(self, window: int = WINDOW, first_sequence: int = 0, max_open: int = 2048):
        self.window, self.next_sequence, self.max_open = window, first_sequence, max_open
        self.counts = np.zeros(window + 1, "int64")  # open windows at each fill level; the ends stay 0
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.waiting = 0  # open windows
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Pack one document: its whole windows at once, and the rest by the sum-of-squares rule."""
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            self._close([(doc_id, start, ids[4 * start:4 * (start + self.window)], total)])
        if whole < total:
            self._place((doc_id, whole, ids[4 * whole:], total), total - whole)

    def _place(self, piece: tuple, size: int) -> None:
        counts, target = self.counts, self.window - size
        levels = np.flatnonzero(counts[:target + 1])
        # How much the sum of squares grows if a window of each level, or a new one, takes the piece.
        growth = 2 * (counts[levels + size] - counts[levels]) + 2
        if len(levels) and levels[-1] == target:
            growth[-1] -= 1  # a full window leaves the levels
        best = len(growth) - 1 - int(growth[::-1].argmin()) if len(growth) else -1  # of equal levels, the fullest
        level = int(levels[best]) if best >= 0 and growth[best] <= 2 * counts[size] + 1 else 0
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            self.waiting -= 1
            self._close(pieces)
            return
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        self.waiting += level == 0
        if self.waiting > self.max_open:
            self.finish(last=False)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, ids, total, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1

    def finish(self, last: bool = True) -> None:
        """Complete the open windows from one another, fullest first, cutting pieces where a window ends.

        Fewer tokens than a window remain at the end. They are packed into sequences whose lengths are powers
        of two, which need no padding; unless this is the ``last`` call, they stay open instead.
        """
        pieces = [p for level in reversed(self.open) for window in level for p in window][::-1]
        self.open = [[] for _ in range(self.window + 1)]
        self.counts[:] = 0
        self.waiting = 0
        left = sum(len(p[2]) // 4 for p in pieces)
        while left and (last or left >= self.window):
            room = size = min(self.window, 1 << left.bit_length() - 1)
            taken = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                length = len(ids) // 4
                if length > room:
                    pieces.append((doc_id, start + room, ids[4 * room:], total))
                    ids, length = ids[:4 * room], room
                taken.append((doc_id, start, ids, total))
                room -= length
            self._close(taken)
            left -= size
        if left:
            self.open[left].append(pieces[::-1])
            self.counts[left] = self.waiting = 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id``, and pack all tokens into sequences.

    ``tokenizer`` is the path of a BPE tokenizer's JSON file. One row per piece: its document, where it starts
    there, its length and ids (little-endian 32-bit), its document's token count, its sequence and its offset
    there. Every id lies in exactly one piece. Null and empty texts hold the end id alone; rows that repeat a
    document id are packed as documents of their own; other columns are ignored. ``window`` must be a power of two.
    """
    if window & window - 1 or window < 1:
        raise ValueError("the window must be a power of two")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(json_encoder, definition)
        packer = SumOfSquaresPacker(window, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            columns = zip(*rows) if rows else [[] for _ in _PIECES]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

        for batch in (part for whole in batches for part in slices(whole, whole[1])):
            for doc_id, ids in zip(batch[0].to_pylist(), encoder.encode(batch[1])):
                packer.add(doc_id, ids.as_py() + end)
                if len(packer.rows) >= 2000:
                    yield packed()
        packer.finish()
        yield packed()

    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece with a checksum of its ids."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
