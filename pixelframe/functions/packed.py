"""Pixels packed as binary values of a byte each, and Arrow columns of images as matrices.

A packed image takes a quarter of the memory of ``array<int>`` and an eighth of that of a feature vector, which counts
where images are shuffled, kept or sent to Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as compute
from pyspark.sql import Column
from pyspark.sql import functions as F


def numbers(values: pa.Array) -> np.ndarray:
    """A column of whole numbers, with -1 for null."""
    return compute.fill_null(values, -1).to_numpy(zero_copy_only=False).astype("int64")


def lengths_of(values: pa.Array) -> np.ndarray:
    """The number of pixels of each image, packed or not; -1 for null."""
    binary = pa.types.is_binary(values.type)
    return numbers(compute.binary_length(values) if binary else compute.list_value_length(values))


def rows_of(values: pa.Array, size: int) -> np.ndarray:
    """Images of ``size`` pixels each, as arrays of numbers or packed, as the rows of a matrix."""
    if not len(values):
        return np.zeros((0, size), "uint8")
    if pa.types.is_binary(values.type):
        first = np.frombuffer(values.buffers()[1], "int32", 1, 4 * values.offset)[0]
        return np.frombuffer(values.buffers()[2] or b"", "uint8", len(values) * size, first).reshape(len(values), size)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), size)


def packed_rows(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix of bytes as a column of packed images."""
    return _packed(np.full(len(rows), rows.shape[1]), pa.array(rows.ravel()))


def _packed(lengths: np.ndarray, data: pa.Array) -> pa.Array:
    """Binary values of the given lengths (-1: null) that lie one after another in ``data``."""
    ends = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))]).astype("int32")
    valid = np.packbits(lengths >= 0, bitorder="little").tobytes()
    values = data.cast(pa.uint8()).to_numpy().tobytes()  # an error for values that are no bytes
    return pa.Array.from_buffers(pa.binary(), len(lengths), [pa.py_buffer(b) for b in (valid, ends.tobytes(), values)])


def pack(pixels: str | Column = "pixels") -> Column:
    """``array<int>`` pixels from 0 to 255 as a binary value of a byte each; null stays null, other values are an error."""
    @F.arrow_udf("binary")
    def packed(values: pa.Array) -> pa.Array:
        return _packed(lengths_of(values), values.flatten())

    return packed(pixels)
