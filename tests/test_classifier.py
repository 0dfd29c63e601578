"""Classifier stages against plain-Python arithmetic, MLlib's own models, and save/load round trips."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pixelframe.operators import classifier as clf

rng = np.random.default_rng(11)


def _brute_force(pixels, pc, k, weights, hidden, classes):
    """Projection and network for one image, one multiplication at a time."""
    f = [p / 255.0 for p in pixels]
    z = [sum(f[i] * pc[i * k + j] for i in range(len(f))) for j in range(k)]
    w1, at = weights[: k * hidden], k * hidden
    b1, at = weights[at: at + hidden], at + hidden
    w2, at = weights[at: at + hidden * classes], at + hidden * classes
    b2 = weights[at: at + classes]
    h = [1 / (1 + math.exp(-(sum(z[i] * w1[i * hidden + j] for i in range(k)) + b1[j]))) for j in range(hidden)]
    o = [sum(h[i] * w2[i * classes + c] for i in range(hidden)) + b2[c] for c in range(classes)]
    best = max(range(classes), key=lambda c: (o[c], -c))
    total = sum(math.exp(x) for x in o)
    return z, best, [math.exp(x) / total for x in o]


def _model(height=3, width=3, k=2, classes=4, labels=None):
    hidden = 2 * k
    n = height * width
    return {
        "model_id": f"m{height}x{width}", "height": height, "width": width, "k": k,
        "labels": labels or [str(c) for c in range(classes)], "layers": [k, hidden, classes],
        "pc": list(rng.normal(size=n * k)), "weights": list(rng.normal(size=(k + 1) * hidden + (hidden + 1) * classes)),
    }


@pytest.fixture(scope="module")
def images(spark):
    rows = [("s", i, 3, 3, [int(x) for x in rng.integers(0, 256, size=9)]) for i in range(6)]
    rows.append(("s", 6, 3, 3, [0] * 9))             # all-black image
    rows.append(("s", 7, 3, 3, [255] * 9))           # all-white image
    rows.append(("s", 8, 3, 3, None))                # no pixels
    rows.append(("s", 9, 3, 3, [1, 2, 3]))           # too short for its shape
    rows.append(("t", 0, 2, 2, [10, 20, 30, 40]))    # another size
    return spark.createDataFrame(rows, "shard string, image_id bigint, height int, width int, pixels array<int>")


def test_stages_match_brute_force(spark, images):
    m = _model()
    pipe = clf.model_pipeline(m)
    rows = images.where((F.col("height") == 3) & F.col("pixels").isNotNull() & (F.size("pixels") == 9))
    rows = rows.withColumn("features", F.transform("pixels", lambda p: p / 255.0))
    got = {r["image_id"]: r for r in pipe.transform(rows).collect()}
    assert len(got) == 8
    for i, r in got.items():
        z, best, prob = _brute_force(r["pixels"], m["pc"], m["k"], m["weights"], 2 * m["k"], 4)
        assert r["principal_features"] == pytest.approx(z, abs=1e-9)
        assert r["label_index_prediction"] == best
        assert r["probability"] == pytest.approx(prob, abs=1e-9)
        assert r["label_prediction"] == m["labels"][best]


def test_score_models_matches_pipeline_and_skips_unusable_rows(spark, images):
    small, large = _model(2, 2, 2, 4), _model(3, 3, 2, 4, labels=["a", "b", "c", "d"])
    scored = clf.score_models(images, [small, large]).collect()
    keys = sorted((r["model_id"], r["shard"], r["image_id"]) for r in scored)
    assert keys == sorted([("m2x2", "t", 0)] + [("m3x3", "s", i) for i in range(8)])
    for r in scored:
        m = small if r["model_id"] == "m2x2" else large
        px = images.where((F.col("shard") == r["shard"]) & (F.col("image_id") == r["image_id"])).first()["pixels"]
        _, best, prob = _brute_force(px, m["pc"], m["k"], m["weights"], 2 * m["k"], 4)
        assert r["label_index_prediction"] == best
        assert r["label_prediction"] == m["labels"][best]
        assert r["confidence"] == pytest.approx(prob[best], abs=1e-9)


def test_label_lookup_and_decode(spark):
    df = spark.createDataFrame([("7",), ("3",), (None,), ("255",)], "label string")
    out = clf.LabelLookup(labels=["3", "7"]).transform(df).collect()
    assert [r["label_index"] for r in out] == [1.0, 0.0, None, None]
    idx = spark.createDataFrame([(1.0,), (0.0,), (None,)], "label_index_prediction double")
    decoded = clf.LabelDecode(labels=["3", "7"]).transform(idx).collect()
    assert [r["label_prediction"] for r in decoded] == ["7", "3", None]
    bad = spark.createDataFrame([(2.0,)], "label_index_prediction double")
    with pytest.raises(Exception, match="outside the dictionary"):
        clf.LabelDecode(labels=["3", "7"]).transform(bad).collect()


def test_lookup_passes_through_without_label(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert clf.LabelLookup(labels=["a"]).transform(df).columns == ["x"]


def test_network_weight_layout_matches_mllib(spark):
    x = rng.normal(size=(120, 4))
    y = (x[:, 0] + x[:, 1] > 0).astype(int) + (x[:, 2] > 1).astype(int)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "f array<double>, y double")
    mlp = MultilayerPerceptronClassifier(featuresCol="v", labelCol="y", layers=[4, 5, 3], seed=3, maxIter=30)
    model = mlp.fit(df.withColumn("v", array_to_vector("f")))
    ours = clf.Network(layers=[4, 5, 3], weights=list(model.weights.toArray()), inputCol="f").transform(df)
    theirs = model.transform(df.withColumn("v", array_to_vector("f")))
    a = ours.select("label_index_prediction", "probability").collect()
    b = theirs.select("prediction", "probability").collect()
    for r, s in zip(a, b):
        assert r["label_index_prediction"] == s["prediction"]
        assert r["probability"] == pytest.approx(list(s["probability"].toArray()), abs=1e-9)


def test_components_match_numpy_eigenvectors(spark):
    x = rng.normal(size=(300, 6)) * np.array([5.0, 3.0, 2.0, 1.0, 0.5, 0.1])
    df = spark.createDataFrame([(list(map(float, r)),) for r in x], "f array<double>")
    pc, explained = clf.fit_components(df.select(array_to_vector("f").alias("features")), k=3)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1]
    expected = clf.signed_components(vectors[:, order[:3]])
    assert pc == pytest.approx(expected, abs=1e-6)
    assert explained == pytest.approx(values[order[:3]] / values.sum(), abs=1e-9)
    for j in range(3):
        lead = np.argmax(np.abs(pc[:, j]))
        assert pc[lead, j] > 0


def test_signed_components_first_of_equal_magnitudes():
    pc = np.array([[-0.5, 0.2], [0.5, -0.9], [0.1, 0.1]])
    out = clf.signed_components(pc)
    assert out[:, 0].tolist() == [0.5, -0.5, -0.1]
    assert out[:, 1].tolist() == [-0.2, 0.9, -0.1]


def test_save_load_round_trip(spark, images, tmp_path):
    m = _model()
    rows = images.where((F.col("height") == 3) & F.col("pixels").isNotNull() & (F.size("pixels") == 9))
    rows = rows.withColumn("features", F.transform("pixels", lambda p: p / 255.0))
    rows = rows.withColumn("label", F.lit("2"))
    pipe = clf.model_pipeline(m)
    path = str(tmp_path / "model")
    clf.save(pipe, path)
    clf.save(pipe, path)
    loaded = clf.load(path)
    cols = ["image_id", "label_index", "principal_features", "label_index_prediction", "probability",
            "label_prediction"]
    before = sorted(pipe.transform(rows).select(*cols).collect())
    after = sorted(loaded.transform(rows).select(*cols).collect())
    assert before == after
    assert [type(s).__name__ for s in loaded.stages] == ["LabelLookup", "Projection", "Network", "LabelDecode"]


@pytest.mark.parametrize("rows, partitions", [(100, 8), (95_000, 10)])
def test_training_spreads_with_the_number_of_rows(spark, monkeypatch, rows, partitions):
    seen = []

    def fit_network(projected, layers, *args):
        seen.append((projected.rdd.getNumPartitions(), projected.count()))
        return [0.0] * ((layers[0] + 1) * layers[1] + (layers[1] + 1) * layers[2]), 1

    monkeypatch.setattr(clf, "fit_network", fit_network)
    train = spark.range(rows).select((F.col("id") % 3).cast("string").alias("label"), array_to_vector(
        F.array((F.col("id") % 7).cast("double"), (F.col("id") % 11).cast("double"))).alias("features"))
    clf.fit_classifier(train, k=1)
    assert seen == [(partitions, rows)]


def test_fit_classifier_learns_separable_digits(spark):
    # made-up 4x4 images: each class lights a different quadrant, with noise
    rows = []
    for i in range(400):
        c = i % 4
        img = rng.integers(0, 40, size=(4, 4))
        img[(c // 2) * 2:(c // 2) * 2 + 2, (c % 2) * 2:(c % 2) * 2 + 2] += 200
        rows.append((str(c), [float(v) / 255 for v in img.reshape(-1)]))
    df = spark.createDataFrame(rows, "label string, f array<double>").select(
        "label", array_to_vector("f").alias("features"))
    pipe, info = clf.fit_classifier(df, k=3, max_iter=60)
    assert info["layers"] == [3, 6, 4]
    scored = pipe.transform(df.withColumnRenamed("label", "truth"))
    right = scored.where(F.col("truth") == F.col("label_prediction")).count()
    assert right / 400 >= 0.9


def test_training_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    rows = spark.sparkContext.parallelize([([float(i % 7), float(i % 3)], float(i % 2)) for i in range(60)], 3).map(counted)
    projected = spark.createDataFrame(rows, "principal_features array<double>, label_index double")
    clf.fit_projected(projected, [2, 4, 2], 60, max_iter=2)
    assert seen.value == 60
