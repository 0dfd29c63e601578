"""Byte-level BPE through a sentencepiece model that is written directly from a rank file.

A byte-level vocabulary lists byte strings by merge rank. Mapping each byte to a printable character turns
it into pieces of text; scored by negative rank and without any normalisation, sentencepiece then merges in
exactly the order of the ranks. Pre-tokens are encoded one by one, and decoding inverts the byte mapping.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import PieceEncoder, kept_encoder, per_array, tokenizer_file
from pixelframe.session import read_table

#: The split pattern of the vocabulary: contractions, words, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A printable character for each byte, so that pieces hold no white space or control characters.
BYTE_CHARS = [chr(0x4E00 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in order of rank, which is also their id."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a whole number, a 32-bit float, or length-prefixed bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised BPE model whose piece ``i`` is ``tokens[i]`` with score ``-i``.

    An unknown piece, which sentencepiece requires, follows the last token; no text can reach it when the
    vocabulary holds all 256 single bytes.
    """
    pieces = [_field(1, "".join(map(BYTE_CHARS.__getitem__, t)).encode()) + _field(2, -float(i))
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no start, end or padding piece
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def byte_encoder(model: bytes, pattern: str = PATTERN) -> PieceEncoder:
    """An encoder that splits text by ``pattern`` and encodes each match with the sentencepiece ``model``."""
    import regex
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern).findall

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        tokens = [split(piece) for piece in pieces]
        mapped = ["".join(map(BYTE_CHARS.__getitem__, t.encode())) for ts in tokens for t in ts]
        ids = iter(processor.encode(mapped, num_threads=1))
        return [[i for _ in ts for i in next(ids)] for ts in tokens]

    return PieceEncoder(encode_pieces)


def encode_bpe(text: Column, tokens: list[bytes], pattern: str = PATTERN) -> Column:
    """The ids of each text as little-endian 32-bit integers; null and empty texts give no ids."""
    model = sentencepiece_model(tokens)
    return per_array(lambda: kept_encoder(byte_encoder, model, pattern).encode, "binary")(text)


def decode_bpe(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that encoded ids stand for; null ids give no bytes."""
    model = sentencepiece_model(tokens)

    def decoder():
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        byte_of = {c: b for b, c in enumerate(BYTE_CHARS)}
        pieces = pa.array([bytes(map(byte_of.__getitem__, processor.id_to_piece(i))) for i in range(len(tokens))])

        def decode(values: pa.Array) -> pa.Array:
            values = pc.fill_null(values, b"")
            found = np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy() // 4)]).astype("int32")
            start = np.frombuffer(values.buffers()[1], "int32", 1, 4 * values.offset)[0] if len(values) else 0
            all_ids = np.frombuffer(values.buffers()[2] or b"", "<u4", found[-1], start)
            decoded = pieces.take(pa.array(all_ids))
            # The bytes of all texts lie in one buffer in order; a text ends where its last token does.
            ends = np.frombuffer(decoded.buffers()[1], "int32", len(decoded) + 1) if len(decoded) else np.zeros(1, "int32")
            return pa.Array.from_buffers(pa.binary(), len(values),
                                         [None, pa.py_buffer(ends[found].astype("int32")), decoded.buffers()[2]])

        return decode

    return per_array(decoder, "binary")(ids)


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them again, and return digests of both.

    One row per document: its token count, the SHA-256 of its ids and the SHA-256 of the decoded bytes,
    which is that of the text itself. A null text counts as empty.
    """
    tokens = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", encode_bpe(F.col("text"), tokens).alias("ids"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_bpe(F.col("ids"), tokens), 256).alias("decoded_sha256"),
    )
