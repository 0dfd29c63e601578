"""Principal components of images too large for a pixels x pixels covariance matrix.

Subspace iteration needs only products of the covariance with a thin matrix of a few dozen columns, and each image adds
its own share to them. So every pass sums a ``pixels x columns`` matrix over the images, whose size follows from the image
size alone. Passes end when the leading eigenvalues stand still.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.operators.fold_components import signed_components

SPARE = 16  # columns beyond the wanted components, which make the iteration converge faster
PASSES = 12  # the most passes over the images
STILL = 1e-3  # relative change of the eigenvalues that ends the iteration
ROWS = 256  # images in one matrix product
BLOCK = 8192  # pixels whose sums travel in one row
BATCH_BYTES = 32 << 20  # packed images that a task gets at once
GROUP_ROWS = 64  # images in a row group
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass(frozen=True)
class Components:
    """``vectors`` is ``pixels x k``; ``eigenvalues`` and ``total``, the variance of all pixels, are of pixel/255."""

    vectors: np.ndarray
    eigenvalues: np.ndarray
    total: float


def _bytes(values: pa.Array) -> np.ndarray:
    """Images, as arrays of numbers or as binary values of a byte per pixel, as the rows of a matrix of bytes."""
    if pa.types.is_binary(values.type):
        return np.stack([np.frombuffer(v.as_buffer(), "uint8") for v in values])
    return values.flatten().to_numpy().astype("uint8").reshape(len(values), -1)


def _scaled(part: np.ndarray) -> np.ndarray:
    return part.astype("float32") / np.float32(255)


def _scores(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``rows / 255`` times ``vectors``, a block of pixels at a time to save memory."""
    return sum(_scaled(rows[:, at:at + BLOCK]) @ vectors[at:at + BLOCK] for at in range(0, len(vectors), BLOCK))


@contextmanager
def batches_of(spark: SparkSession, pixels: int) -> Iterator[None]:
    """Python gets about ``BATCH_BYTES`` of packed images at a time in jobs that run within this block.

    Spark counts rows for that and not bytes, so a batch of its usual length would hold gigabytes of large images.
    """
    before = spark.conf.get(BATCH_SETTING)
    most = max(1, BATCH_BYTES // max(pixels, 1))
    if int(before) > most or int(before) <= 0:
        spark.conf.set(BATCH_SETTING, str(most))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def _products(images: DataFrame, basis: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Image count, sum of squared pixels, pixel sums, and the sum over images ``x`` of ``x (x' basis)``.

    Each core sums its images, and the sums are then added up block by block of pixels, so no task and not the driver holds
    more than one of them.
    """
    context = images.sparkSession.sparkContext
    shared = context.broadcast(basis)
    pixels, columns = basis.shape
    blocks = range(0, pixels, BLOCK)
    schema = "block int, n long, squares double, sums binary"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, squares, total = 0, 0.0, np.zeros((pixels, columns + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = _bytes(batch.column(0).slice(at, ROWS))
                scores = np.column_stack([_scores(rows, shared.value), np.ones(len(rows), "float32")])
                count += len(rows)
                for block in blocks:
                    part = _scaled(rows[:, block:block + BLOCK])
                    squares += float(np.vdot(part, part))
                    total[block:block + BLOCK] += part.T @ scores
        if count:
            for block in blocks:
                yield _block(block, count, squares, total[block:block + BLOCK])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for block, own in groupby(rows, key=lambda row: row[0]):
            count, squares, total = 0, 0.0, 0.0
            for _, n, part, values in own:
                count, squares, total = count + n, squares + part, total + np.frombuffer(values, "float32").astype("float64")
            yield _block(block, count, squares, total)

    parts = images.select("pixels").coalesce(context.defaultParallelism).mapInArrow(sums, schema)
    found = parts.repartition("block").sortWithinPartitions("block").mapInArrow(added, schema)
    total = np.zeros((pixels, columns + 1))
    for row in found.collect():
        total[row.block:row.block + BLOCK] = np.frombuffer(row.sums, "float32").reshape(-1, columns + 1)
    shared.destroy()
    return row.n, row.squares, total[:, -1], total[:, :-1]


def _block(block: int, count: int, squares: float, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([block], pa.int32()), pa.array([count]), pa.array([squares]), pa.array([sums.astype("float32").tobytes()])],
                           names=["block", "n", "squares", "sums"])


def fit_large_components(images: DataFrame, k: int = 32, seed: int = 7) -> Components | None:
    """The top ``k`` principal components of ``images(pixels)``, all of one size, or None for fewer than two images.

    ``pixels`` holds values from 0 to 255, as an array or as binary with a byte per pixel. The images are read once in each
    pass, so they should lie in a table. Spark reads a row group of Parquet in steps of thousands of rows, so large images
    should be written with few rows to a group; see :func:`write_images`.
    """
    first = images.select("pixels").take(2)
    if len(first) < 2:
        return None
    pixels = len(first[0].pixels)
    size = F.length("pixels") if images.schema["pixels"].dataType.typeName() == "binary" else F.size("pixels")
    fits = F.when(size == pixels, F.col("pixels")).otherwise(F.raise_error(F.lit("images differ in size")))
    images = images.select(fits.alias("pixels"))
    columns = min(pixels, k + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((pixels, columns)))[0].astype("float32")
    before = np.zeros(k)
    for _ in range(PASSES):
        with batches_of(images.sparkSession, pixels):
            count, squares, total, products = _products(images, basis)
        mean = total / count
        products = (products - np.outer(total, mean @ basis)) / (count - 1)
        small = basis.T @ products
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, vectors = np.maximum(values[::-1][:k], 0), basis @ turns[:, ::-1][:, :k]
        variance = (squares - count * float(mean @ mean)) / (count - 1)
        if np.all(np.abs(values - before[:len(values)]) <= np.maximum(STILL * values, 1e-7 * variance)):
            break
        before = values
        basis = np.linalg.qr(products)[0].astype("float32")
    return Components(signed_components(vectors), values, variance)


def write_images(images: DataFrame, path: str) -> None:
    """Write packed images to the new folder ``path`` in row groups of ``GROUP_ROWS``, so that readers hold only so many."""
    images.write.option("parquet.block.row.count.limit", GROUP_ROWS).parquet(path)


def save_components(spark: SparkSession, found: Components, path: str) -> None:
    """Write one row per component to the new folder ``path``, for :func:`project_large`."""
    rows = [(j, float(value), float(value / found.total) if found.total else 0.0, bytearray(vector.astype("<f4").tobytes()))
            for j, (value, vector) in enumerate(zip(found.eigenvalues, found.vectors.T))]
    spark.createDataFrame(
        rows, "component int, eigenvalue double, explained_variance double, loadings binary").write.parquet(path)


def project_large(images: DataFrame, path: str, out: str = "principal_features") -> DataFrame:
    """``images`` with ``out``, their pixels projected onto the components saved at ``path``; null for other sizes."""
    saved = images.sparkSession.read.parquet(path).orderBy("component").collect()
    vectors = np.stack([np.frombuffer(r.loadings, "<f4") for r in saved], axis=1)
    shared = images.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        length = pc.binary_length(values) if pa.types.is_binary(values.type) else pc.list_value_length(values)
        fits = np.flatnonzero(pc.fill_null(pc.equal(length, len(shared.value)), False))
        scores: list = [None] * len(values)
        for at in range(0, len(fits), ROWS):
            own = fits[at:at + ROWS]
            for row, score in zip(own, _scores(_bytes(values.take(pa.array(own))), shared.value)):
                scores[row] = score
        return pa.array(scores, pa.list_(pa.float64()))

    return images.withColumn(out, project(F.col("pixels")))
