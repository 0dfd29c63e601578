"""The digit classifier as a saveable Spark ML pipeline of four stages.

    label text --LabelLookup--> label_index
    features   --Projection---> principal_features   (top-k principal components, no centring)
    principal_features --Network--> label_index_prediction, probability   (logistic hidden layer, softmax)
    label_index_prediction --LabelDecode--> label_prediction

``StringIndexer`` learns the label dictionary (most frequent first, ties by text), a distributed covariance gives the
components, and L-BFGS trains the network on sums over blocks of images. The fitted parameters are kept in four small
stages whose state is plain lists, so a pipeline fitted here and a model stored as table rows score through the same
code, and both save and load with Spark ML's own persistence.

Scoring is dense linear algebra, which Spark SQL expressions evaluate element by element; the projection
and network therefore run as Arrow-batched pandas UDFs doing one matrix product per batch. The
parameters they carry are bounded by the model shape (pixels x k and the layer sizes), never by the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField, StructType

from pixelframe.functions.packed import lengths_of, numbers, rows_of
from pixelframe.operators.fold_components import fold_sums, leading_components, signed_components
from pixelframe.operators.large_components import fit_large_components
from pixelframe.operators.network_training import train_network

# Training settings of the classifier: components, seed, block size, iterations and tolerance.
DEFAULT_K = 32
SEED = 1030937410110397110
BLOCK_SIZE = 256
MAX_ITER = 100
TOL = 1e-7

# Parameters (doubles) of the models that one pass over the images scores; a 784-pixel, 32-component model has
# about 25,000.
GROUP_PARAMETERS = 5_000_000

# Images in one matrix product when scoring, which bounds what a task holds beside its Arrow batch.
BATCH_ROWS = 1024

# The most pixels for which the products of all pairs are summed; their sum then takes 20 MB.
COVARIANCE_PIXELS = 1_600

# Network training runs over one partition for so many rows, and over no fewer than the least number. Sums over
# partitions round differently, so a number that follows from the rows alone keeps the trained weights the same on every
# cluster.
TRAIN_ROWS = 10_000
LEAST_TRAIN_PARTITIONS = 8

PREDICTION_SCHEMA = StructType([
    StructField("label_index_prediction", DoubleType()),
    StructField("probability", ArrayType(DoubleType())),
])


def _as_array(df: DataFrame, column: str) -> F.Column:
    """``column`` as ``array<double>`` whether it holds a Spark ML vector or an array."""
    if isinstance(df.schema[column].dataType, VectorUDT):
        return vector_to_array(F.col(column))
    return F.col(column).cast("array<double>")


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Stack a batch of equal-length arrays into one ``rows x width`` matrix."""
    if len(values) == 0:
        return np.zeros((0, width))
    return np.stack(values.to_numpy()).astype(np.float64, copy=False).reshape(len(values), width)


def _place(rows: np.ndarray, ok: np.ndarray) -> pd.Series:
    """An object Series with row ``i`` of ``rows`` at each position where ``ok`` holds, None elsewhere."""
    out = [None] * len(ok)
    for position, row in zip(np.flatnonzero(ok), rows):
        out[position] = row
    return pd.Series(out, dtype=object)


class LabelLookup(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Encode label text as its position (a double, from 0) in the label dictionary.

    Labels that are null or not in the dictionary get a null index. A frame without the input column
    passes through unchanged, so scoring needs no label.
    """

    labels = Param(Params._dummy(), "labels", "label dictionary in index order",
                   typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, labels=None, inputCol="label", outputCol="label_index"):
        super().__init__()
        self._setDefault(inputCol="label", outputCol="label_index")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source = self.getInputCol()
        if source not in dataset.columns:
            return dataset
        dictionary = F.array(*[F.lit(x) for x in self.getOrDefault(self.labels)])
        position = F.array_position(dictionary, F.col(source).cast("string"))
        index = F.when(position > 0, (position - 1).cast("double"))
        return dataset.withColumn(self.getOutputCol(), index)


class LabelDecode(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Map a predicted index back to its label text; an index outside the dictionary fails the job."""

    labels = Param(Params._dummy(), "labels", "label dictionary in index order",
                   typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, labels=None, inputCol="label_index_prediction", outputCol="label_prediction"):
        super().__init__()
        self._setDefault(inputCol="label_index_prediction", outputCol="label_prediction")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = self.getOrDefault(self.labels)
        dictionary = F.array(*[F.lit(x) for x in labels])
        index = F.col(self.getInputCol())
        whole = index.isNotNull() & (index == F.floor(index)) & (index >= 0) & (index < len(labels))
        decoded = F.when(index.isNull(), F.lit(None).cast("string")).when(
            whole, F.element_at(dictionary, index.cast("int") + 1)
        ).otherwise(F.raise_error(F.concat(F.lit("label index outside the dictionary: "),
                                           index.cast("string"))))
        return dataset.withColumn(self.getOutputCol(), decoded)


class Projection(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Project features onto ``k`` principal components: ``z_j = sum_i f_i * pc[i * k + j]``, no centring.

    The input may be a vector, an array of doubles or packed pixels, which are divided by 255; the output is
    ``array<double>`` of length ``k``.
    Rows whose feature count differs from the model's get a null projection.
    """

    k = Param(Params._dummy(), "k", "number of components", typeConverter=TypeConverters.toInt)
    pc = Param(Params._dummy(), "pc", "components, pixel-major: pc[i * k + j]",
               typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, k=None, pc=None, inputCol="features", outputCol="principal_features"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="principal_features")
        self._set(**self._input_kwargs)

    def components(self) -> np.ndarray:
        """The ``pixels x k`` component matrix."""
        k = self.getOrDefault(self.k)
        return np.asarray(self.getOrDefault(self.pc), dtype=np.float64).reshape(-1, k)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pc = self.components()
        n, k = pc.shape

        @F.arrow_udf(ArrayType(DoubleType()))
        def project(features: pa.Array) -> pa.Array:
            binary = pa.types.is_binary(features.type)
            fits = np.flatnonzero(lengths_of(features) == n)
            scores = np.zeros((len(fits), k))
            for at in range(0, len(fits), BATCH_ROWS):
                own = rows_of(features.take(pa.array(fits[at:at + BATCH_ROWS])), n)
                scores[at:at + BATCH_ROWS] = (own / 255.0 if binary else own) @ pc
            ends = np.zeros(len(features) + 1, "int32")
            ends[fits + 1] = k
            missing = np.ones(len(features) + 1, bool)
            missing[fits] = missing[-1] = False
            return pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype="int32"), mask=missing), pa.array(scores.ravel()))

        packed = dataset.schema[self.getInputCol()].dataType == BinaryType()
        source = F.col(self.getInputCol()) if packed else _as_array(dataset, self.getInputCol())
        return dataset.withColumn(self.getOutputCol(), project(source))


class Network(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A feed-forward network with logistic hidden layers and a softmax output.

    ``weights`` holds, layer by layer, the input-major matrix (input i, unit j at ``i * units + j``)
    followed by the unit biases, the layout MLlib's multilayer perceptron uses. Appends
    ``label_index_prediction`` (the position of the largest output, lowest on ties, as a double) and
    ``probability`` (the softmax of the outputs, in index order).
    """

    layers = Param(Params._dummy(), "layers", "layer sizes, input first", typeConverter=TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "matrices and biases, layer by layer",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, layers=None, weights=None, inputCol="principal_features"):
        super().__init__()
        self._setDefault(inputCol="principal_features")
        self._set(**self._input_kwargs)

    def matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(W, b)`` per layer, ``W`` of shape inputs x units."""
        layers = self.getOrDefault(self.layers)
        flat = np.asarray(self.getOrDefault(self.weights), dtype=np.float64)
        expected = sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))
        if len(flat) != expected:
            raise ValueError(f"layers {layers} need {expected} weights, got {len(flat)}")
        out, at = [], 0
        for a, b in zip(layers[:-1], layers[1:]):
            w = flat[at:at + a * b].reshape(a, b)
            at += a * b
            out.append((w, flat[at:at + b]))
            at += b
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = self.matrices()
        width = layers[0][0].shape[0]

        @F.pandas_udf(PREDICTION_SCHEMA)
        def predict(features: pd.Series) -> pd.DataFrame:
            ok = features.map(lambda a: a is not None and len(a) == width).to_numpy(dtype=bool)
            index = np.full(len(features), np.nan)
            probability = np.zeros((0, 1))
            if ok.any():
                h = _matrix(features[ok], width)
                for w, b in layers[:-1]:
                    h = 1.0 / (1.0 + np.exp(-(h @ w + b)))
                w, b = layers[-1]
                o = h @ w + b
                e = np.exp(o - o.max(axis=1, keepdims=True))
                index[ok] = np.argmax(o, axis=1).astype(np.float64)
                probability = e / e.sum(axis=1, keepdims=True)
            return pd.DataFrame({"label_index_prediction": index, "probability": _place(probability, ok)})

        scored = dataset.withColumn("_prediction", predict(_as_array(dataset, self.getInputCol())))
        return scored.select(
            *dataset.columns,
            F.col("_prediction.label_index_prediction").alias("label_index_prediction"),
            F.col("_prediction.probability").alias("probability"),
        )


def assemble(labels: Sequence[str], k: int, pc: Sequence[float], layers: Sequence[int],
             weights: Sequence[float], features: str = "features") -> PipelineModel:
    """The four-stage classifier from its parameters (as stored in a models table row)."""
    labels = [str(x) for x in labels]
    return PipelineModel(stages=[
        LabelLookup(labels=labels),
        Projection(k=int(k), pc=[float(x) for x in pc], inputCol=features),
        Network(layers=[int(x) for x in layers], weights=[float(x) for x in weights]),
        LabelDecode(labels=labels),
    ])


def fit_labels(train: DataFrame, label: str = "label") -> list[str]:
    """The label dictionary: distinct label texts by image count descending, ties by text ascending."""
    indexer = StringIndexer(inputCol=label, outputCol="_label_index", stringOrderType="frequencyDesc",
                            handleInvalid="skip")
    return list(indexer.fit(train.select(F.col(label).cast("string").alias(label))).labels)


def fit_components(train: DataFrame, k: int = DEFAULT_K, features: str = "features"):
    """Top-``k`` principal components of ``features`` and their shares of the total variance.

    ``features`` are vectors, arrays or packed pixels, which stand for pixel/255. One pass adds up pixels and their
    products, as :func:`pixelframe.operators.fold_components.fold_sums` does. Beyond ``COVARIANCE_PIXELS`` that sum is too
    large for one machine, and subspace iteration takes its place. Returns ``(pc, explained)``: the sign-fixed
    ``pixels x k`` matrix and the shares.
    """
    pc, values, total = component_variances(train, k, features)
    return pc, values / total if total else values


def component_variances(train: DataFrame, k: int = DEFAULT_K, features: str = "features", size: int | None = None
                        ) -> tuple[np.ndarray, np.ndarray, float]:
    """The top-``k`` components as in :func:`fit_components`, their eigenvalues and the total variance.

    Where the caller doesn't tell the ``size`` of the images, a first look at them finds it.
    """
    packed = train.schema[features].dataType == BinaryType()
    rows = train.select(F.lit(0).cast("long").alias("fold"),
                        (F.col(features) if packed else _as_array(train, features)).alias("pixels"))
    if size is None:
        first = rows.select("pixels").first()
        size = len(first.pixels) if first else 0
    if packed and size > COVARIANCE_PIXELS:
        found = fit_large_components(rows, k)
        if found is not None:
            return found.vectors.astype("float64"), found.eigenvalues, found.total
    sums = fold_sums(rows, size)
    if not sums:
        raise ValueError("components need at least one image")
    pc, values, total = leading_components(sums, None, k)
    scale = 255.0 ** 2 if packed else 1.0
    return pc, values / scale, total / scale


def fit_network(projected: DataFrame, layers: Sequence[int], seed: int = SEED, block_size: int = BLOCK_SIZE,
                max_iter: int = MAX_ITER, tol: float = TOL, features: str = "principal_features",
                label: str = "label_index"):
    """Train the network on rows with features and a label index; returns ``(weights, iterations)``."""
    rows = projected.select(_as_array(projected, features).cast("array<float>").alias("x"), F.col(label).cast("double").alias("y"))
    weights, iterations = train_network(rows, layers, seed, block_size, max_iter, tol)
    return weights.tolist(), iterations


def fit_projected(projected: DataFrame, layers: Sequence[int], rows: int, seed: int = SEED,
                  block_size: int = BLOCK_SIZE, max_iter: int = MAX_ITER, tol: float = TOL, partitions: int | None = None):
    """Train the network on ``rows`` projected images with a label index; returns ``(weights, iterations)``.

    The rows are dealt out and ordered by content, so equal rows give equal weights. They travel in single precision, in
    which the network is trained.
    """
    features = _as_array(projected, "principal_features")
    projected = projected.select(features.cast("array<float>").alias("principal_features"), "label_index",
                                 F.xxhash64(features, "label_index").alias("key"))
    partitions = partitions or max(LEAST_TRAIN_PARTITIONS, -(-rows // TRAIN_ROWS))
    projected = projected.repartition(partitions, "key").sortWithinPartitions("key")
    return fit_network(projected, layers, seed, block_size, max_iter, tol)


def fit_classifier(train: DataFrame, k: int = DEFAULT_K, hidden: int | None = None, seed: int = SEED,
                   block_size: int = BLOCK_SIZE, max_iter: int = MAX_ITER, tol: float = TOL,
                   features: str = "features", label: str = "label", partitions: int | None = None,
                   keep: bool = True):
    """Fit indexer, projection, network and decoder in order on ``train`` (label text and features).

    The indexer comes first because the output layer needs the number of labels. The training rows are
    cached for the passes made over them, unless ``keep`` is false, as for a stored table that is quickly read again. Training runs over ``partitions``, by default a number that
    grows with the rows. Returns ``(pipeline, info)`` where ``info``
    holds the layers, the iteration count, the explained variance and the number of training rows.
    """
    train = train.select(F.col(label).cast("string").alias("label"), F.col(features).alias("features"))
    train = train.where(F.col("label").isNotNull())
    if keep:
        train.persist()
    try:
        labels = fit_labels(train)
        pc, explained = fit_components(train, k)
        lookup = LabelLookup(labels=labels)
        projection = Projection(k=k, pc=[float(x) for x in pc.reshape(-1)])
        layers = [k, hidden or 2 * k, len(labels)]
        projected = projection.transform(lookup.transform(train)).select("principal_features", "label_index")
        rows = train.count()
        weights, iterations = fit_projected(projected, layers, rows, seed, block_size, max_iter, tol, partitions)
    finally:
        if keep:
            train.unpersist()
    pipeline = PipelineModel(stages=[lookup, projection, Network(layers=layers, weights=weights),
                                     LabelDecode(labels=labels)])
    return pipeline, {"labels": labels, "layers": layers, "iterations": iterations, "explained": explained,
                      "rows": rows}


def save(pipeline: PipelineModel, path: str) -> str:
    """Write ``pipeline`` to ``path``, replacing a model saved there before."""
    pipeline.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    """Read a pipeline written by :func:`save`."""
    return PipelineModel.load(path)


MODEL_COLUMNS = ["model_id", "height", "width", "k", "labels", "layers", "pc", "weights"]


def stored_models(models: DataFrame) -> list[dict]:
    """The models table's rows as parameter dicts in order of their id."""
    return sorted((r.asDict() for r in models.select(*MODEL_COLUMNS).collect()), key=lambda m: m["model_id"])


def _model_groups(models: Sequence[dict]) -> list[list[dict]]:
    """The models in groups of at most ``GROUP_PARAMETERS`` parameters; a larger model is a group of its own."""
    groups, room = [[]], GROUP_PARAMETERS
    for model in models:
        size = len(model["pc"]) + len(model["weights"])
        if groups[-1] and size > room:
            groups.append([])
            room = GROUP_PARAMETERS
        groups[-1].append(model)
        room -= size
    return groups


def model_pipeline(model: dict, features: str = "features") -> PipelineModel:
    """The four-stage pipeline of one stored model row."""
    return assemble(model["labels"], model["k"], model["pc"], model["layers"], model["weights"], features)


def as_stored(pipeline: PipelineModel, model_id: str | None, height: int, width: int) -> dict:
    """The parameters of a fitted pipeline as in a row of the models table, for :func:`score_models`."""
    lookup, projection, network, _ = pipeline.stages
    return {"model_id": model_id, "height": height, "width": width, "k": projection.getOrDefault("k"),
            "labels": lookup.getOrDefault("labels"), "pc": projection.getOrDefault("pc"),
            "layers": network.getOrDefault("layers"), "weights": network.getOrDefault("weights")}


def score_models(images: DataFrame, models: Sequence[dict], keep: Sequence[str] = ("shard", "image_id")) -> DataFrame:
    """Score every image with every model of its height and width.

    One pass over the images scores as many models as fit in a task's memory; more models take further passes.

    ``images`` holds ``height``, ``width`` and ``pixels`` (unsigned bytes, which may be packed) plus the ``keep`` columns.
    Each Arrow batch is split by image size and multiplied by the matching models' matrices, so the
    images are read once however many models there are. Rows whose pixel count is not height * width
    are not scored. Output: ``model_id``, the ``keep`` columns, ``label_index_prediction``,
    ``label_prediction`` and ``confidence`` (the softmax probability of the chosen class).
    """
    return reduce(DataFrame.unionByName, [_score_group(images, group, keep) for group in _model_groups(models)])


def _score_group(images: DataFrame, models: Sequence[dict], keep: Sequence[str]) -> DataFrame:
    prepared = []
    for m in models:
        stages = model_pipeline(m).stages
        prepared.append((m["model_id"], int(m["height"]), int(m["width"]), stages[1].components(),
                         stages[2].matrices(), [str(x) for x in m["labels"]]))
    keep = list(keep)
    fields = [images.schema[c] for c in keep]
    schema = StructType([StructField("model_id", StringType()), *fields,
                         StructField("label_index_prediction", DoubleType()),
                         StructField("label_prediction", StringType()),
                         StructField("confidence", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = dict(zip(columns, whole.slice(at, BATCH_ROWS).columns))
                heights, widths, lengths = numbers(batch["height"]), numbers(batch["width"]), lengths_of(batch["pixels"])
                for model_id, h, w, pc, layers, labels in prepared:
                    fits = pa.array(np.flatnonzero((heights == h) & (widths == w) & (lengths == h * w)))
                    if not len(fits):
                        continue
                    out = rows_of(batch["pixels"].take(fits), h * w) / 255.0 @ pc
                    for wt, b in layers[:-1]:
                        out = 1.0 / (1.0 + np.exp(-(out @ wt + b)))
                    wt, b = layers[-1]
                    o = out @ wt + b
                    index = np.argmax(o, axis=1)
                    e = np.exp(o - o.max(axis=1, keepdims=True))
                    confidence = e[np.arange(len(index)), index] / e.sum(axis=1)
                    if index.max() >= len(labels):
                        raise ValueError(f"model {model_id} predicts an index outside its labels")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([model_id] * len(fits), pa.string()), *(batch[c].take(fits) for c in keep),
                         pa.array(index.astype("float64")), pa.array(labels, pa.string()).take(pa.array(index)),
                         pa.array(confidence)], names=schema.fieldNames())

    columns = list(dict.fromkeys([*keep, "height", "width", "pixels"]))
    return images.select(*columns).mapInArrow(score, schema)


__all__ = ["LabelLookup", "LabelDecode", "Projection", "Network", "assemble", "fit_classifier",
           "fit_labels", "fit_components", "fit_network", "signed_components", "save", "load",
           "stored_models", "model_pipeline", "score_models"]
