"""Training jobs beyond a single fit: searches, a model for each image size, promotion and a report of all runs.

The fits of one job run at the same time over one cached table. A single fit of this small network leaves most of a
cluster idle, so Spark shares the executors among them.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.packed import pack
from pixelframe.operators import classifier as clf
from pixelframe.operators import images as ops
from pixelframe.operators.fold_components import components_without, fold_sums
from pixelframe.plans.classifier_jobs import all_models, packed_digits, packed_rows, predict_held_out
from pixelframe.session import fresh_dir, timed
from pixelframe.sources.ledger import add_record, read_records
from pixelframe.sources.model_register import promote
from pixelframe.sources.tables import read_table

log = logging.getLogger("pixelframe")

AT_ONCE = 4  # fits that run at the same time


def side_by_side(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work(item)`` for all items, a few at a time, with results in their order."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def dictionary(counts: Iterable[tuple[str, int]]) -> list[str]:
    """The labels of ``(label, images)`` pairs, the most frequent first and ties by text."""
    totals: Counter[str] = Counter()
    for label, images in counts:
        totals[label] += images
    return sorted(totals, key=lambda label: (-totals[label], label))


def percent(correct: int, images: int) -> float | None:
    return 100.0 * correct / images if images else None


def test_rows(spark: SparkSession, folder: str, height: int = 28, width: int = 28) -> DataFrame:
    """The usable images of the fixed test set; replayed rows are still there."""
    rows = read_table(spark, folder, "t10k_images").where(F.col("label").between(0, 9))
    return ops.usable(rows, height, width).select(*ops.KEY, "label", "height", "width", "pixels")


def test_images(spark: SparkSession, folder: str, height: int = 28, width: int = 28) -> DataFrame:
    """The usable images of the fixed test set: label text and packed features, once each."""
    rows = test_rows(spark, folder, height, width)
    return ops.distinct_images(rows.select(*ops.KEY, F.col("label").cast("string").alias("label"), pack("pixels").alias("features")))


def tune_classifier(spark: SparkSession, folder: str, ks: Sequence[int] = (16, 32, 64), folds: int = 3,
                    path: str | None = None) -> DataFrame:
    """Accuracy of each number of components ``ks`` on each fold; then the best is trained on all images and saved.

    An image's fold is its id modulo ``folds``. Every fold's labels, components and network are learned from the other
    folds only. The final model goes to ``path`` (a new folder by default), replacing an earlier one, and its accuracy on
    the fixed test set is logged.
    """
    size = 28 * 28
    rows = packed_digits(spark, folder, "train", 28, 28)
    fold = F.pmod("image_id", F.lit(folds)).cast("long").alias("fold")
    rows = rows.select(*ops.KEY, fold, F.col("label").cast("string").alias("label"), "pixels").persist()
    try:
        sums = fold_sums(rows, size)
        counts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
        total = {f: sum(n for (g, _), n in counts.items() if g == f) for f in range(folds)}
        results = []
        usable = [f for f in range(folds) if sum(total.values()) > total[f]]
        if usable:
            most = max(ks)
            pc = np.hstack([components_without(sums, f, most) for f in usable])
            projected = clf.Projection(k=pc.shape[1], pc=pc.ravel().tolist()).transform(
                rows.select("fold", "label", F.col("pixels").alias("features")))
            projected = projected.select("fold", "label", "principal_features").persist()

            def correct(case: tuple[int, int]) -> int:
                k, f = case
                labels = dictionary([(label, n) for (g, label), n in counts.items() if g != f])
                own = F.slice("principal_features", usable.index(f) * most + 1, k).alias("principal_features")
                coded = clf.LabelLookup(labels=labels).transform(projected.select("fold", "label", own))
                layers = [k, 2 * k, len(labels)]
                weights, _ = clf.fit_projected(coded.where(F.col("fold") != f).select("principal_features", "label_index"),
                                               layers, sum(total.values()) - total[f])
                scored = clf.Network(layers=layers, weights=weights).transform(coded.where(F.col("fold") == f))
                return scored.where("label_index_prediction = label_index").count()

            cases = [(k, f) for k in ks for f in usable]
            with timed("cross-validation"):
                right = dict(zip(cases, side_by_side(spark, correct, cases)))
            projected.unpersist()
            best = max(sorted(ks), key=lambda k: sum(n for (own, _), n in right.items() if own == k))
            results = [(k, f, sum(total.values()) - total[f], total[f], n, percent(n, total[f]), k == best)
                       for (k, f), n in right.items()]
            pipeline, _ = clf.fit_classifier(rows.select("label", F.col("pixels").alias("features")), best)
            path = clf.save(pipeline, path or fresh_dir(spark, "tuned-classifier"))
            tested = predict_held_out(pipeline, test_images(spark, folder)).agg(
                F.count("*").alias("n"), F.count_if(F.col("label") == F.col("label_prediction")).alias("right")).first()
            log.info("%s components, saved to %s: %s%% of the test set", best, path, percent(tested.right, tested.n))
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "k int, fold int, train_images bigint, validation_images bigint, "
                                          "correct bigint, accuracy double, best boolean")


def train_each_size(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K, out: str | None = None) -> DataFrame:
    """Train a classifier for every image size on the images whose id isn't a multiple of 5, and predict the others.

    A size whose training images have fewer than two labels, or no pixels, gets no model and null predictions. The models
    are saved as ``<height>x<width>`` below ``out`` (a new folder by default), and each one's accuracy is logged.
    """
    out = out or fresh_dir(spark, "classifiers-by-size")
    rows = packed_digits(spark, folder, None)
    rows = rows.withColumn("label", F.col("label").cast("string")).persist()
    held = F.pmod("image_id", F.lit(5)) == 0
    sizes = rows.groupBy("height", "width").agg(F.count_distinct(F.when(~held, F.col("label"))).alias("labels")).collect()

    def trained(size) -> DataFrame:
        own = rows.where((F.col("height") == size.height) & (F.col("width") == size.width))
        columns = [*ops.KEY, "height", "width", "label"]
        test = own.where(held)
        if size.labels < 2 or not size.height * size.width:
            return test.select(*columns, F.lit(None).cast("string").alias("label_prediction"))
        pipeline, _ = clf.fit_classifier(own.where(~held).select("label", F.col("pixels").alias("features")), min(k, size.height * size.width))
        name = f"{size.height}x{size.width}"
        clf.save(pipeline, f"{out}/{name}")
        model = clf.as_stored(pipeline, name, size.height, size.width)
        scored = clf.score_models(test, [model], keep=columns).select(*columns, "label_prediction")
        found = scored.agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("label_prediction")).alias("right"))
        right = found.first()
        log.info("images of %s: %s%% of %s right", name, percent(right.right, right.n), right.n)
        return scored

    with timed("training by image size"):
        scored = side_by_side(spark, trained, sizes)
    empty = rows.where("false").select(*ops.KEY, "height", "width", "label", F.lit("").alias("label_prediction"))
    return reduce(DataFrame.unionByName, scored, empty)


def retrain_and_promote(spark: SparkSession, folder: str, register: str | None = None) -> DataFrame:
    """Train a new 28x28 classifier, compare it with all stored ones on the fixed test set, and promote the best.

    The best becomes the current model of ``register`` (a new one by default); see
    :func:`pixelframe.sources.model_register.current_model`. On ties a stored model goes before the new one, whose id is
    null. Without test images the current model stays. Training images of fewer than two labels give a new model no chance:
    none is trained, and it counts as right nowhere.
    """
    register = register or fresh_dir(spark, "model-register")
    stored = [m for m in all_models(spark, folder) if (m["height"], m["width"]) == (28, 28)]
    train = packed_rows(spark, folder, "train")
    contenders = list(stored)
    if train.select("label").distinct().count() > 1:
        with timed("retraining"):
            contenders.append(clf.as_stored(clf.fit_classifier(train)[0], None, 28, 28))
    test = test_rows(spark, folder)
    images = test.select(*ops.KEY).distinct().count()
    right = {}
    if contenders:
        scored = clf.score_models(test, contenders, keep=(*ops.KEY, "label")).dropDuplicates(["model_id", *ops.KEY])
        right = dict(scored.where(F.col("label").cast("string") == F.col("label_prediction"))
                     .groupBy("model_id").count().collect())
    best = max(contenders, key=lambda m: right.get(m["model_id"], 0), default=None) if images else None
    if best:
        number = promote(spark, register, clf.model_pipeline(best), best["model_id"])
        log.info("promotion %s in %s: %s", number, register, best["model_id"] or "the new model")
    rows = [(name, images, right.get(name, 0), percent(right.get(name, 0), images), best is not None and best["model_id"] == name)
            for name in [*(m["model_id"] for m in stored), None]]
    return spark.createDataFrame(rows, "model_id string, images bigint, correct bigint, accuracy double, promoted boolean")


RUN_COLUMNS = ("run_id bigint, started_at timestamp, fit_seconds double, iterations int, train_images bigint, "
               "test_images bigint, explained_variance double, accuracy double")


def train_eval_report(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Train the 28x28 classifier, measure it on the fixed test set, and add the run to ``report``, which is returned.

    ``report`` is a folder, by default a new one. Runs may overlap: each gets a number of its own, and rows of earlier runs
    never change.
    """
    report = report or fresh_dir(spark, "training-report")
    started, clock = datetime.now(timezone.utc), time.perf_counter()
    pipeline, info = clf.fit_classifier(packed_rows(spark, folder, "train"))
    seconds = time.perf_counter() - clock
    tested = predict_held_out(pipeline, test_images(spark, folder)).agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == F.col("label_prediction")).alias("right")).first()
    add_record(spark, report, lambda number: {
        "run_id": number, "started_at": started.isoformat(), "fit_seconds": seconds, "iterations": info["iterations"],
        "train_images": info["rows"], "test_images": tested.n, "explained_variance": float(sum(info["explained"])),
        "accuracy": percent(tested.right, tested.n)})
    return read_records(spark, report, RUN_COLUMNS)
