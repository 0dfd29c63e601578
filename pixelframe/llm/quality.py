"""Document quality by Bradley-Terry ranking of labelled pairs.

The probability that one document is preferred to another is the logistic function of the difference of their
scores, and a score is a weighted sum of text features. The weights come from logistic loss on the feature
differences of pairs of a good and a bad document. A quantile of the labelled scores then gives the threshold:
as large a share lies below it as is labelled bad.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import per_value
from pixelframe.session import read_table

#: The score of a document that lies exactly on the threshold.
THRESHOLD = 0.7
_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = np.zeros((256, 5 + len(_SIGNS)))
for _byte in range(256):
    _char = chr(_byte)
    _CLASSES[_byte, :5] = ("A" <= _char <= "Z", "0" <= _char <= "9", _char == "\n", _byte < 32 and _char != "\n",
                           _byte > 127)
    if _char in _SIGNS:
        _CLASSES[_byte, 5 + _SIGNS.index(_char)] = 1


def text_features(text: str | None) -> np.ndarray:
    """What the whole text says about its quality, each number between 0 and about 2.

    Shares of character kinds and of single signs, of words that repeat the word before, of distinct words and of
    words in capitals, the mean word length, and the length. Shares enter as roots, so that a bad part shows in
    a text that is mostly good. A null text counts as empty.
    """
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, "uint8"), minlength=256) @ _CLASSES
    n = max(len(words), 1)
    shares = np.array([sum(map(eq, words, words[1:])) / n, len(set(words)) / n, sum(map(bytes.isupper, words)) / n])
    sizes = [min(len(data) / n / 20, 2), np.log1p(n) / 10, np.log1p(len(data)) / 15]
    return np.concatenate([np.sqrt(counts / max(len(data), 1)), np.sqrt(shares), sizes])


@dataclass
class QualityModel:
    """Feature weights and the line that maps a ranking score to a number between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def rank(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights

    def score(self, text: str | None) -> float:
        z = (self.rank(text_features(text)) - self.cut) / self.spread + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_ranking(features: np.ndarray, good: np.ndarray, pairs: int = 20_000, penalty: float = 1e-3,
                steps: int = 400) -> QualityModel:
    """Learn the ranking from features and labels (true: good).

    ``pairs`` pairs of a good and a bad document are drawn with a fixed seed. Without documents of both kinds
    nothing can be ranked, and every text scores on the side of the only kind.
    """
    width = features.shape[1] if features.ndim == 2 else len(text_features(""))
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if len(good) and not good.any() else -1.0, 1.0)
    mean, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - mean) / scale
    draw = np.random.default_rng(0)
    better, worse = (draw.choice(np.flatnonzero(kind), pairs) for kind in (good, ~good))
    differences = x[better] - x[worse]
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):  # full-batch Adam on the logistic loss
        missed = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        gradient = penalty * weights - missed @ differences / pairs
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    ranks = np.sort(x @ weights)
    bad = int((~good).sum())
    cut = (ranks[bad - 1] + ranks[bad]) / 2
    return QualityModel(mean, scale, weights, float(cut), float(ranks.std() / 4 + 1e-9))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit the ranking to ``docs(doc_id, text)`` with ``labels(doc_id, good)``.

    At most about ``max_rows`` labelled documents are used, chosen by a hash of their id; their features, not their
    texts, come to the driver. Null labels are left out.
    """
    labels = labels.where(F.col("good").isNotNull() & F.col("doc_id").isNotNull())
    share = max_rows / max(labels.count(), 1)
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    features = per_value(lambda: lambda text: text_features(text).tolist(), "array<double>", pa.list_(pa.float64()))
    # The few labels are sent to the documents, so no text is shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "good")), "doc_id")
    found = rows.select("doc_id", "good", features(F.col("text")).alias("x")).toPandas()
    found = found.sort_values("doc_id", kind="stable")
    return fit_ranking(np.array(found["x"].tolist()), found["good"].to_numpy(bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The quality of each whole text between 0 and 1; from 0.7 it counts as good. Null texts count as empty."""
    def scorer() -> Callable[[str | None], float]:
        return model.score

    return per_value(scorer, "double", pa.float64())(text)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part of its labels, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The ranking learned from the labels in ``folder``, without the held-out quarter."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    return fit_quality(read_table(spark, folder, "documents"),
                       labels.select("doc_id", (F.col("quality") == 1).alias("good")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it counts as good, with the held-out part marked."""
    model = document_quality_model(spark, folder)
    scored = read_table(spark, folder, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
