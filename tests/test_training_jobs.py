"""Cross-validation and training by image size on made-up digits that a small model can learn."""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pytest

from pixelframe.operators import classifier as clf
from pixelframe.plans import training_jobs as jobs
from pixelframe.sources import model_register

SCHEMA = ("shard string, image_id bigint, split string, label int, height int, width int, pixels array<int>, "
          "captured_at timestamp")


def made_up(rng, count, size, labels, split="train", shard="s"):
    """Images with a bright bar whose column tells the label."""
    rows = []
    for i in range(count):
        label = labels[i // 7 % len(labels)]
        image = rng.integers(0, 60, (size, size))
        image[:, label * size // 10:label * size // 10 + 2] = rng.integers(180, 256)
        rows.append((f"{shard}{size}", i, split, label, size, size, image.ravel().tolist(), dt.datetime(2026, 3, 1)))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = np.random.default_rng(2), str(tmp_path_factory.mktemp("images"))
    rows = made_up(rng, 330, 28, [1, 4, 8]) + made_up(rng, 150, 5, [0, 6]) + made_up(rng, 20, 7, [3])
    rows += [("e", i, "train", 2, 0, 9, [], dt.datetime(2026, 3, 1)) for i in range(7)]
    rows += rows[:40] + [("bad", 1, "train", None, 28, 28, None, dt.datetime(2026, 3, 1))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/labelled_images.parquet")
    test = made_up(rng, 60, 28, [1, 4, 8], "t10k", "t")
    spark.createDataFrame(test, SCHEMA).write.parquet(f"{root}/t10k_images.parquet")
    return root


def test_tuning_reports_each_fold_and_saves_the_best(spark, folder, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "pixelframe"):
        rows = jobs.tune_classifier(spark, folder, ks=(1, 4), path=str(tmp_path / "model")).collect()
    assert {(r.k, r.fold, r.train_images, r.validation_images) for r in rows} == {
        (k, f, 220, 110) for k in (1, 4) for f in range(3)}
    assert all(r.accuracy == 100 * r.correct / 110 for r in rows)
    right = {k: sum(r.correct for r in rows if r.k == k) for k in (1, 4)}
    best = max((1, 4), key=right.get)
    assert {r.k for r in rows if r.best} == {best} and right[4] == 330
    assert clf.load(str(tmp_path / "model")).stages[1].getOrDefault("k") == best
    assert any("of the test set" in r.message for r in caplog.records)


def test_every_size_has_its_own_model(spark, folder, tmp_path):
    rows = jobs.train_each_size(spark, folder, out=str(tmp_path)).collect()
    found = {size: [r for r in rows if r.height == size] for size in (28, 5, 7, 0)}
    assert {size: len(own) for size, own in found.items()} == {28: 66, 5: 30, 7: 4, 0: 2}
    assert all(r.label == r.label_prediction for size in (28, 5) for r in found[size])
    assert all(r.label_prediction is None for size in (7, 0) for r in found[size])
    assert sorted(p.name for p in tmp_path.iterdir()) == ["28x28", "5x5"]


def test_no_images(spark, folder, tmp_path):
    for name in ("labelled_images", "t10k_images"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.tune_classifier(spark, str(tmp_path)).collect() == []
    assert jobs.train_each_size(spark, str(tmp_path)).collect() == []


def with_models(spark, folder, tmp_path, models):
    """A copy of the tables with the given rows as stored models."""
    for name in ("labelled_images", "t10k_images"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(models, "model_id string, height int, width int, k int, labels array<string>, pc array<double>, "
                                  "layers array<int>, weights array<double>").write.parquet(f"{tmp_path}/models.parquet")
    return str(tmp_path)


def constant(model_id, label, size=28):
    """A stored model that predicts one label for every image."""
    return model_id, size, size, 1, [label], [0.0] * size * size, [1, 1], [0.0, 0.0]


def test_the_best_model_is_promoted(spark, folder, tmp_path):
    tables = with_models(spark, folder, tmp_path, [constant("b", "4"), constant("a", "4"), constant("c", "1", 5)])
    register = f"{tmp_path}/register"
    rows = {r.model_id: r for r in jobs.retrain_and_promote(spark, tables, register).collect()}
    fours = spark.read.parquet(f"{tables}/t10k_images.parquet").where("label = 4").count()
    assert {name: (r.images, r.correct, r.promoted) for name, r in rows.items()} == {
        "a": (60, fours, False), "b": (60, fours, False), None: (60, 60, True)}
    assert model_register.current_model(spark, register).stages[0].getOrDefault("labels") == ["1", "4", "8"]


def test_ties_and_missing_test_images(spark, folder, tmp_path):
    one_label = spark.read.parquet(f"{folder}/labelled_images.parquet").where("label = 4")
    tests = spark.read.parquet(f"{folder}/t10k_images.parquet")
    tables = with_models(spark, folder, tmp_path, [constant("b", "4"), constant("a", "4")])
    one_label.write.mode("overwrite").parquet(f"{tables}/labelled_images.parquet")
    register = f"{tmp_path}/register"
    rows = jobs.retrain_and_promote(spark, tables, register).collect()
    assert [(r.model_id, r.promoted) for r in rows] == [("a", True), ("b", False), (None, False)]
    tests.limit(0).write.mode("overwrite").parquet(f"{tables}/t10k_images.parquet")
    rows = jobs.retrain_and_promote(spark, tables, register).collect()
    assert [(r.images, r.accuracy, r.promoted) for r in rows] == [(0, None, False)] * 3
    assert model_register.current_model(spark, register).stages[0].getOrDefault("labels") == ["4"]


def test_the_report_keeps_earlier_runs(spark, folder, tmp_path):
    first = jobs.train_eval_report(spark, folder, f"{tmp_path}/report").collect()
    both = jobs.train_eval_report(spark, folder, f"{tmp_path}/report").orderBy("run_id").collect()
    assert both[:1] == first and [r.run_id for r in both] == [1, 2]
    for run in both:
        assert (run.train_images, run.test_images, run.accuracy) == (330, 60, 100.0)
        assert run.fit_seconds > 0 and 1 <= run.iterations <= 100 and 0 < run.explained_variance <= 1
        assert abs(run.started_at.timestamp() - dt.datetime.now().timestamp()) < 600
