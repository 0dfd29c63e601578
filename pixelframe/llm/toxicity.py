"""Toxic documents and passages by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words and word beginnings that occur in significantly more
toxic documents than chance allows become evidence, and in toxic documents the words with evidence are the toxic
tokens that the field learns from. Each token has a state, clean or toxic; its potential depends on its evidence,
and neighbouring states share a potential. Forward-backward marginals tell how likely each token is toxic, and
together they score the document.

Most tokens carry no evidence and look alike to the field. A run of them multiplies the chain by a power of one
matrix, so the exact marginals of a whole text cost little more than finding its tokens with evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm.pieces import per_value
from pixelframe.llm.quality import held_out
from pixelframe.session import fresh_dir, read_table

BEGINNINGS = range(3, 8)  # lengths of word beginnings that can be evidence
LEAST_ODDS = 2.0  # log of how much likelier in toxic documents a trait must be, about 7 times
LEAST_RATIO = 18.0  # log of the likelihood ratio, enough for tens of millions of traits
PART = 2_000  # windows that the fit takes through the field at once, to bound its memory
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_WORD = re.compile(r"\S+")


def word_traits(word: str) -> list[str]:
    """A lower-case word without signs around it, marked as whole, and its beginnings."""
    word = word.strip(_EDGES)
    return [word + "$", *(word[:n] for n in BEGINNINGS if n < len(word))] if word else []


def outline(text: str | None) -> dict:
    """The distinct traits of a text's words, and its least hash of three words in a row, which near copies mostly
    share."""
    import xxhash

    words = (text or "").lower().split()
    rows = (" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1)))
    return {"traits": list({t for w in set(words) for t in word_traits(w)}), "least": min(map(xxhash.xxh64_hexdigest, rows))}


def learn_evidence(docs: DataFrame) -> dict[str, float]:
    """Traits that mark toxic documents of ``docs(text, toxic)``, with the log of how much likelier they are there.

    Near copies would make any of their words look telling, so of documents with one label and least hash only one
    counts. A trait must be at least about seven times likelier in toxic documents, and beat chance by a likelihood
    ratio that no trait reaches by luck. Only such traits come to the driver.
    """
    outlines = per_value(lambda: outline, "traits array<string>, least string",
                         pa.struct([("traits", pa.list_(pa.string())), ("least", pa.string())]))
    rows = docs.select("toxic", outlines(F.col("text")).alias("o")).select("toxic", "o.*")
    rows = rows.groupBy("toxic", "least").agg(F.first("traits").alias("traits")).persist()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return {}
    base = toxic / (toxic + clean)
    a, b = F.col("in_toxic"), F.col("in_clean")
    share = a / (a + b)
    ratio = a * F.log(share / base) + F.when(b > 0, b * F.log((1 - share) / (1 - base))).otherwise(0)
    odds = F.log((a + 0.5) * (clean + 1) / ((toxic + 1) * (b + 0.5)))
    found = (rows.select("toxic", F.explode("traits").alias("trait")).groupBy("trait")
             .agg(F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_clean"))
             .where((a > 0) & (odds >= LEAST_ODDS) & (ratio >= LEAST_RATIO)).select("trait", odds.alias("odds")).collect())
    rows.unpersist()
    return {r.trait: r.odds for r in sorted(found)}


class EvidenceFinder:
    """Finds the words with evidence in a text, remembering up to ``limit`` words."""

    def __init__(self, evidence: dict[str, float], limit: int = 1_000_000):
        class Known(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= limit:
                    self.clear()
                self[word] = found = max((evidence.get(t, 0.0) for t in word_traits(word)), default=0.0)
                return found

        self.known = Known()

    def find(self, text: str | None) -> tuple[int, list[int], list[float]]:
        """The number of words, and the positions and evidence of those that have any."""
        words = (text or "").lower().split()
        values = list(map(self.known.__getitem__, words))
        at = [i for i, value in enumerate(values) if value]
        return len(words), at, [values[i] for i in at]


@dataclass
class TokenField:
    """The field's parameters.

    ``state`` holds the toxic state's potential: a constant, one for having evidence, and a weight of its strength.
    ``change`` holds the potentials of clean-toxic, toxic-clean and toxic-toxic neighbours.
    """

    state: np.ndarray
    change: np.ndarray

    def matrix(self) -> np.ndarray:
        return np.array([[0.0, self.change[0]], [self.change[1], self.change[2]]])

    @classmethod
    def fit(cls, evidence: np.ndarray, labels: np.ndarray, used: np.ndarray, times: np.ndarray,
            steps: int = 100) -> TokenField:
        """Maximise the likelihood of ``labels`` over sequences in rows; ``used`` marks tokens that exist, and
        ``times`` says how often each row counts."""
        values = np.array([-3.0, 0.0, 0.5, 0.0, 0.0, 0.0])
        first, second = np.zeros(6), np.zeros(6)
        toxic = labels * times[:, None]
        wanted = np.array([toxic.sum(), (toxic * (evidence > 0)).sum(), (toxic * evidence).sum(),
                           *_pair_counts(labels, used, times)])
        parts = [slice(at, at + PART) for at in range(0, len(evidence), PART)]
        for step in range(1, steps + 1):
            field = cls(values[:3], values[3:])
            expected = sum(field._expected(evidence[part], used[part], times[part]) for part in parts)
            gradient = (expected - wanted) / max(wanted[1], 1) + 0.01 * values
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(values[:3], values[3:])

    def _expected(self, evidence: np.ndarray, used: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Forward-backward over all rows at once: what the field expects of the toxic tokens, those with evidence,
        their evidence, and each change of state. Messages are odds of the toxic state."""
        enter, leave, stay = np.exp(self.change)
        evidence, used = np.ascontiguousarray(evidence.T), np.ascontiguousarray(used.T)
        known = evidence > 0
        local = np.exp(self.state[0] + self.state[1] * known + self.state[2] * evidence)
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, len(local)):
            forward[t] *= (enter + stay * forward[t - 1]) / (1 + leave * forward[t - 1])
        for t in range(len(local) - 2, -1, -1):
            after = local[t + 1] * backward[t + 1]
            backward[t] = np.where(used[t + 1], (leave + stay * after) / (1 + enter * after), 1.0)
        odds = forward * backward
        marginals = odds / (1 + odds) * used * times
        before, after = forward[:-1], local[1:] * backward[1:]
        share = used[1:] * times / (1 + enter * after + leave * before + stay * before * after)
        return np.array([marginals.sum(), (marginals * known).sum(), (marginals * evidence).sum(),
                         enter * (after * share).sum(), leave * (before * share).sum(),
                         stay * (before * after * share).sum()])

    def marginals(self, length: int, at: list[int], evidence: list[float]) -> list[float]:
        """How likely each token with evidence is toxic, given the whole sequence of ``length`` tokens."""
        quiet = np.exp(self.matrix()) * [1.0, np.exp(self.state[0])]
        roots, vectors = np.linalg.eig(quiet)
        order = np.argsort(-roots)
        roots, vectors = roots[order], vectors[:, order]
        inverse = np.linalg.inv(vectors)

        @lru_cache(maxsize=None)
        def run(tokens: int) -> np.ndarray:
            """The effect of so many tokens without evidence, up to a common factor."""
            return vectors * (roots / roots[0]) ** tokens @ inverse

        local = [np.array([1.0, np.exp(self.state[0] + self.state[1] + self.state[2] * e)]) for e in evidence]
        change = np.exp(self.matrix())
        start = np.array([1.0, np.exp(self.state[0])])
        forward = []
        for i, place in enumerate(at):
            if i == 0:
                ahead = local[0] if place == 0 else start @ run(place - 1) @ change * local[0]
            else:
                ahead = forward[-1] @ run(place - at[i - 1] - 1) @ change * local[i]
            forward.append(ahead / ahead.sum())
        found, back = [], run(length - at[-1] - 1) @ np.ones(2) if at else None
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * back
            found.append(float(both[1] / both.sum()))
            if i:
                back = run(at[i] - at[i - 1] - 1) @ (change @ (local[i] * back))
                back = back / back.sum()
        return found[::-1]


def _pair_counts(labels: np.ndarray, used: np.ndarray, times: np.ndarray) -> list[float]:
    before, after, both = labels[:, :-1], labels[:, 1:], used[:, 1:]
    return [float(pairs.sum(1) @ times) for pairs in (~before & after & both, before & ~after & both, before & after & both)]


@dataclass
class ToxicityModel:
    """Evidence, field and the weights that turn a document's marginals into its score."""

    evidence: dict[str, float]
    field: TokenField
    weights: np.ndarray

    def detector(self) -> Callable[[str | None], dict]:
        """A function that gives a text's score and its toxic spans as code-point offsets."""
        finder = EvidenceFinder(self.evidence)

        def detect(text: str | None) -> dict:
            length, at, evidence = finder.find(text)
            marginals = self.field.marginals(length, at, evidence)
            score = 1 / (1 + np.exp(-np.clip(summary(length, marginals) @ self.weights, -500, 500)))
            toxic = {i for i, p in zip(at, marginals) if p >= 0.5}
            spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(_WORD.finditer(text))
                     if i in toxic] if toxic else []
            return {"score": float(score), "spans": spans}

        return detect


def summary(length: int, marginals: list[float]) -> np.ndarray:
    """What a document's marginals say together: a constant, the toxic tokens expected, and their density."""
    expected = sum(marginals)
    return np.array([1.0, np.log(0.01 + expected), np.log(0.01 + 100 * expected / max(length, 1))])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 2_000, window: int = 256) -> ToxicityModel:
    """Fit the field to ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most about ``max_rows`` documents of either label are used, chosen by a hash of their id. Only the
    evidence and the places of words that have it come to the driver. The field learns from all windows of ``window``
    tokens that cover these texts; windows without evidence differ in length only, so each length is computed once and
    counted as often as it occurs. Null labels are left out; without any toxic document no text scores as toxic.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), max_rows / max(counts.get(True, 0), 1)).otherwise(
        max_rows / max(counts.get(False, 0), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    path = fresh_dir(spark, "toxicity")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path).repartition(12, "doc_id")

    evidence = learn_evidence(sample)

    finding = pa.struct([("length", pa.int64()), ("at", pa.list_(pa.int64())), ("evidence", pa.list_(pa.float64()))])
    places = per_value(lambda: lambda text, find=EvidenceFinder(evidence).find: dict(
        zip(("length", "at", "evidence"), find(text))), "length long, at array<long>, evidence array<double>", finding)
    found = sample.select("doc_id", "toxic", places(F.col("text")).alias("found")).select(
        "doc_id", "toxic", "found.*").toPandas().sort_values("doc_id", kind="stable")
    toxic = found["toxic"].to_numpy(bool)

    strengths, labelled, lengths, quiet = [], [], [], np.zeros(window + 1, "int64")
    for length, at, values, is_toxic in zip(found["length"], found["at"], found["evidence"], toxic):
        sizes = np.minimum(length - np.arange(0, length, window), window)
        at = np.asarray(at, "int64")
        marked, rows = np.unique(at // window, return_inverse=True)
        lines = np.zeros((len(marked), window))
        lines[rows, at % window] = values
        strengths.append(lines)
        labelled.append((lines > 0) & is_toxic)
        lengths.append(sizes[marked])
        quiet += np.bincount(np.delete(sizes, marked), minlength=window + 1)
    if not toxic.any() or not evidence:
        return ToxicityModel({}, TokenField(np.array([-3.0, 0, 0]), np.zeros(3)), np.array([-5.0, 0, 0]))
    plain = np.flatnonzero(quiet)
    strengths = np.concatenate([*strengths, np.zeros((len(plain), window))])
    labelled = np.concatenate([*labelled, np.zeros((len(plain), window), bool)])
    times = np.concatenate([np.ones(len(strengths) - len(plain)), quiet[plain]])
    exists = np.arange(window) < np.concatenate([*lengths, plain])[:, None]
    field = TokenField.fit(strengths, labelled, exists, times)
    x = np.array([summary(n, field.marginals(n, list(at), list(e)))
                  for n, at, e in zip(found["length"], found["at"], found["evidence"])])
    weights, sizes = np.zeros(3), np.where(toxic, 1 / max(counts[True] and toxic.sum(), 1) * counts[True],
                                           counts.get(False, 0) / max((~toxic).sum(), 1))
    sizes = sizes / sizes.sum()
    for _ in range(50):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (sizes * (p - toxic)) + 1e-4 * weights
        curve = (x * (sizes * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(3)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return ToxicityModel(evidence, field, weights)


def toxic_spans(text: Column, model: ToxicityModel) -> Column:
    """For each whole text ``score``, between 0 and 1, and ``spans``, the toxic words' offsets in code points.

    Null and empty texts have no spans and the score of a text without evidence.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return per_value(model.detector, "score double, spans array<struct<start: int, end: int>>",
                     pa.struct([("score", pa.float64()), ("spans", pa.list_(span))]))(text)


def document_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from the labels in ``folder``, without the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    return fit_toxicity(read_table(spark, folder, "documents"),
                        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic, with the held-out part marked."""
    model = document_toxicity_model(spark, folder)
    found = read_table(spark, folder, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), toxic_spans(F.col("text"), model).alias("found"))
    scored = found.select("doc_id", "held_out", F.col("found.score").alias("score"), F.size("found.spans").alias("n_spans"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_spans")
