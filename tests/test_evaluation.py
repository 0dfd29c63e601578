"""Evaluation jobs end to end over made-up tables written to a folder, against plain-Python scoring."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pixelframe.operators import images as ops
from pixelframe.operators import metrics
from pixelframe.plans import classifier_jobs as cj
from tests.idx_files import images_file, labels_file, listing

rng = np.random.default_rng(21)
H = W = 3
LABELS = [str(d) for d in range(10)]
MODELS = "model_id string, created_at timestamp, height int, width int, k int, layers array<int>, " \
         "labels array<string>, pc array<double>, weights array<double>, seed bigint, block_size int, " \
         "max_iter int, tol double"
WARPS = "warp_id bigint, op string, x double, y double, angle double, matrix array<double>, compat boolean"
IMAGES = "shard string, image_id bigint, split string, label int, height int, width int, pixels array<int>, " \
         "captured_at timestamp, ingested_at timestamp"
T0 = dt.datetime(2026, 6, 1)


def _model_row(model_id="cand-28a"):
    k, hidden = 2, 4
    return (model_id, T0, H, W, k, [k, hidden, 10], LABELS, [float(x) for x in rng.normal(size=H * W * k)],
            [float(x) for x in rng.normal(size=(k + 1) * hidden + (hidden + 1) * 10)], 1, 256, 100, 1e-7)


def _predict(model, pixels):
    """Label text a model row predicts for one image, computed one term at a time."""
    _, _, _, _, k, layers, labels, pc, w = model[:9]
    hidden, classes = layers[1], layers[2]
    f = [p / 255.0 for p in pixels]
    z = [sum(f[i] * pc[i * k + j] for i in range(len(f))) for j in range(k)]
    b1 = k * hidden
    h = [1 / (1 + math.exp(-(sum(z[i] * w[i * hidden + u] for i in range(k)) + w[b1 + u]))) for u in range(hidden)]
    w2 = b1 + hidden
    o = [sum(h[u] * w[w2 + u * classes + c] for u in range(hidden)) + w[w2 + hidden * classes + c]
         for c in range(classes)]
    return labels[max(range(classes), key=lambda c: (o[c], -c))]


def _folder(spark, tmp_path, tables):
    folder = str(tmp_path / "tables")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_evaluate_classifier_counts_scored_idx_records(spark, tmp_path):
    model = _model_row()
    imgs = [rng.integers(0, 256, size=H * W) for _ in range(40)]
    labels = [int(x) for x in rng.integers(0, 10, size=40)]
    root = "/landing/idx/site/day=003"
    files = {
        f"{root}/drop-0/t10k-labels-idx1-ubyte": labels_file(labels[:25]),
        f"{root}/drop-0/t10k-images-idx3-ubyte": images_file(imgs[:25], H, W),
        f"{root}/drop-1/t10k-labels-idx1-ubyte": labels_file(labels[25:]),
        f"{root}/drop-1/t10k-images-idx3-ubyte": images_file(imgs[25:], H, W),
        f"{root}/drop-2/t10k-labels-idx1-ubyte": labels_file([1, 2]),           # counts differ: skipped
        f"{root}/drop-2/t10k-images-idx3-ubyte": images_file(imgs[:3], H, W),
        f"{root}/drop-3/train-labels-idx1-ubyte": labels_file(labels[:5]),      # other split: not scored
        f"{root}/drop-3/train-images-idx3-ubyte": images_file(imgs[:5], H, W),
    }
    folder = _folder(spark, tmp_path, {"idx_files": listing(spark, files),
                                       "models": spark.createDataFrame([model], MODELS)})
    got = {r["label"]: [r[d] for d in LABELS] for r in cj.evaluate_classifier(spark, folder).collect()}
    want: dict[str, list[int]] = {}
    for label, img in zip(labels, imgs):
        row = want.setdefault(str(label), [0] * 10)
        row[int(_predict(model, [int(v) for v in img]))] += 1
    assert got == want


def test_candidates_are_judged_on_logged_cases(spark, small):
    """Counts from the stored tables against a plain loop over the log and the batch scores."""
    scores = {}
    for r in cj.batch_score_images(spark, small).collect():
        scores.setdefault((r.shard, r.image_id), {})[r.model_id] = r.label_prediction
    log = {r.prediction_id: r for r in spark.read.parquet(f"{small}/predictions.parquet").collect()}
    want = {}
    for r in log.values():
        for candidate, found in scores.get((r.shard, r.image_id), {}).items() if r.label is not None else ():
            counts = want.setdefault((r.model_id, candidate), [0] * 4)
            counts[2 * (r.label_prediction != r.label) + (found != r.label)] += 1
    got = {(r.model_id, r.candidate_id): r for r in cj.shadow_evaluation(spark, small).collect()}
    assert len(got) == len({r.model_id for r in log.values()}) * 4 and want.keys() <= got.keys()
    for key, r in got.items():
        counts = want.get(key, [0] * 4)
        assert [r.both_right, r.only_deployed_right, r.only_candidate_right, r.both_wrong] == counts
        assert r.cases == sum(counts)


def test_review_thresholds_do_not_depend_on_the_ranges(spark):
    rows = [("m", "1", "1", [0.1, 0.9]), ("m", "1", "2", [0.8]), ("m", "1", "1", [0.8, None]), ("m", "1", "1", [0.7]),
            ("m", "1", "1", [float("nan"), 0.6]), ("m", "1", "2", [0.2]), ("m", "1", "1", None), ("m", None, "1", [0.99]),
            ("never", "1", "2", [0.5]), ("unlabelled", None, "2", [0.5])]
    scored = spark.createDataFrame(rows, "model_id string, label string, label_prediction string, probability array<double>")
    for steps in (2, 3, 50):
        for target, best in ((80, (0.6, 5, 4)), (90, (0.9, 1, 1)), (60, (0.2, 6, 4))):
            found = {r[0]: tuple(r[1:]) for r in metrics.review_thresholds(scored, target, steps).collect()}
            assert found == {"m": (7, *best), "never": (1, None, 0, 0), "unlabelled": (0, None, 0, 0)}


def test_labels_are_repaired_from_the_log(spark):
    images = spark.createDataFrame([("s", i, label) for i, label in enumerate([3, None, 11, 255, None, None])] + [("s", 1, None)],
                                   "shard string, image_id long, label int")
    log = spark.createDataFrame([("s", 0, "4"), ("s", 1, "7"), ("s", 1, "7"), ("s", 1, "10"), ("s", 2, "1"), ("s", 2, "2"),
                                 ("s", 3, "11"), ("s", 4, None), ("t", 5, "5")], "shard string, image_id long, label string")
    found = {r.image_id: (r.stored_label, r.label, r.status) for r in ops.repair_labels(images, log).collect()}
    assert found == {0: (3, 3, "kept"), 1: (None, 7, "repaired"), 2: (11, None, "conflict"), 3: (255, None, "missing"),
                     4: (None, None, "missing"), 5: (None, None, "missing")}
