"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's bit is set when it is set in over half of the hashes of the document's word shingles. Two
fingerprints that differ in few bits differ in very few bits of at least one of their segments. So each
segment has a table of its values; every fingerprint looks up all values within a small Hamming ball around its
own, and what it finds is verified on the complete fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.components import connected_components
from pixelframe.llm.pieces import per_value
from pixelframe.session import fresh_dir, read_table

#: Width in bits and lookup radius of each segment, for fingerprints that differ in at most 4 bits: if the
#: segments differed in more bits than their radii, that would make 2 + 2 + 1 bits.
SEGMENTS = ((22, 1), (21, 1), (21, 0))
SEED = 42


def text_fingerprint(shingle: int) -> Callable[[str | None], int]:
    """A function that gives a text's 64-bit SimHash as a signed integer.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer words than ``shingle``
    is one shingle, and one without words has fingerprint zero.
    """
    import xxhash

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        line = b" ".join(words)
        starts = list(accumulate((len(w) + 1 for w in words), initial=0))
        ends = starts[min(shingle, len(words)):]
        counts, size = np.zeros(64, "int64"), len(ends)
        for at in range(0, size, 1 << 16):
            part = zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])
            hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in part], "<u8")
            counts += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
        return int(np.packbits(2 * counts > size, bitorder="little").view("<i8")[0])

    return fingerprint


def simhash(text: Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash of each text over its word shingles, as a long; see :func:`text_fingerprint`."""
    return per_value(lambda: text_fingerprint(shingle), "long", pa.int64())(text)


def similar_fingerprints(prints: DataFrame, max_bits: int = 4,
                         segments: tuple[tuple[int, int], ...] = SEGMENTS) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of the distinct ``prints(print)`` that differ in at most ``max_bits`` bits.

    ``segments`` may be chosen wider for larger tables: a lookup finds a share of 1 in ``2 ** width`` by chance.
    """
    if sum(width for width, _ in segments) != 64 or sum(radius + 1 for _, radius in segments) <= max_bits:
        raise ValueError("the segments must cover 64 bits and their radii every pair within max_bits")
    values, lookups, low = [], [], 0
    for number, (width, radius) in enumerate(segments):
        value = F.shiftrightunsigned("print", low).bitwiseAND((1 << width) - 1)
        ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        segment = F.lit(number).alias("segment")
        values.append(F.struct(segment, value.alias("value")))
        lookups += [F.struct(segment, value.bitwiseXOR(F.lit(flips).cast("long")).alias("value")) for flips in ball]
        low += width
    table = prints.select(F.col("print").alias("b"), F.explode(F.array(*values)).alias("key"))
    wanted = prints.select(F.col("print").alias("a"), F.explode(F.array(*lookups)).alias("key"))
    table = table.select("b", "key.segment", "key.value")
    wanted = wanted.select("a", "key.segment", "key.value")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same = (wanted.segment == table.segment) & (wanted.value == table.value) & (F.col("a") != F.col("b"))
    return wanted.join(table, same & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked_fingerprints(docs: DataFrame, shingle: int, max_bits: int, id_col: str,
                         text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, print)`` of every row, and for each distinct ``print`` its ``first_id`` and its group's ``root``."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "simhash")
    docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("print")).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(similar_fingerprints(prints.select("print"), max_bits))
    return marked, (prints.join(roots, prints.print == roots.node, "left")
                    .select("print", "first_id", F.coalesce("root", "print").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (a long) and ``component_id``, the smallest id that links lead to.

    Documents with one fingerprint are linked as a group, and only distinct fingerprints are compared. Null and
    empty texts have fingerprint zero and are linked like any other. Rows that repeat an id are all returned;
    null ids belong to groups but never name one. Other columns are ignored.
    """
    marked, rooted = _linked_fingerprints(docs, shingle, max_bits, id_col, text_col)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(firsts, "root").select("print", "component_id")
    return marked.join(groups, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id, and all its columns.

    Only linked texts count as copies, so unlinked texts under one id all stay. Rows without an id are all kept.
    """
    _, rooted = _linked_fingerprints(docs.where(F.col(id_col).isNotNull()), shingle, max_bits, id_col, text_col)
    first = rooted.groupBy("root").agg(F.min(F.struct("first_id", "print")).alias("first"))
    taken = {column.lower() for column in docs.columns}
    mark = next(name for name in map("fingerprint_{}".format, count()) if name not in taken)
    key = [id_col, mark]
    kept = first.select(F.col("first.first_id").alias(id_col), F.col("first.print").alias(mark))
    marked = docs.where(F.col(id_col).isNotNull()).withColumn(mark, simhash(F.col(text_col), shingle))
    named = marked.join(kept, key, "left_semi").dropDuplicates(key).drop(mark)
    return named.unionByName(docs.where(F.col(id_col).isNull()))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
