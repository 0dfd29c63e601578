"""Classifier jobs: learn the label dictionary, components and network, save and load pipelines, score
images with stored models and evaluate them.

Training reads the labelled image table (or decoded IDX files); stored models come from the ``models``
table, one row per model with its label dictionary, component matrix and network weights. Fitted
pipelines are written below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions import pixels as px
from pixelframe.functions.packed import pack
from pixelframe.operators import classifier as clf
from pixelframe.operators import images as ops
from pixelframe.operators import metrics
from pixelframe.operators import warps
from pixelframe.plans import warp_jobs
from pixelframe.session import fresh_dir, timed
from pixelframe.sources import idx
from pixelframe.sources.tables import read_table

log = logging.getLogger("pixelframe")

DEFAULT_MODEL = "cand-28a"
DIGITS = metrics.DIGITS
SCORE_COLUMNS = ["shard", "image_id", "label", "label_index", "principal_features", "label_index_prediction",
                 "label_prediction"]


# ---------------------------------------------------------------------------------------------------
# Inputs


def images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_images")


def feature_rows(spark: SparkSession, folder: str, split: str | None = None, height: int = 28,
                 width: int = 28) -> DataFrame:
    """The feature table (label text, pixel/255 vector) of one image size, optionally of one split."""
    rows = images(spark, folder)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    rows = ops.usable(rows, height, width).select(*ops.KEY, "label", "pixels")
    return ops.to_features(ops.distinct_images(rows))


def packed_rows(spark: SparkSession, folder: str, split: str, height: int = 28, width: int = 28) -> DataFrame:
    """As :func:`feature_rows`, with packed pixels for features: an eighth of the size to shuffle and keep."""
    rows = ops.usable(images(spark, folder).where(F.col("split") == split), height, width)
    rows = rows.select(*ops.KEY, F.col("label").cast("string").alias("label"), pack("pixels").alias("features"))
    return ops.distinct_images(rows)


def digit_images(spark: SparkSession, folder: str, split: str | None, height: int | None,
                 width: int | None) -> DataFrame:
    """Distinct images of one size, or of all sizes, with a digit label 0 to 9 and a full pixel array."""
    rows = images(spark, folder).where(F.col("label").between(0, 9))
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return ops.distinct_images(ops.usable(rows, height, width).select(*ops.KEY, "label", "height", "width",
                                                                       "pixels"))


def packed_digits(spark: SparkSession, folder: str, split: str | None, height: int | None = None,
                  width: int | None = None) -> DataFrame:
    """As :func:`digit_images`, with packed pixels."""
    rows = ops.usable(images(spark, folder).where(F.col("label").between(0, 9)), height, width)
    rows = rows if split is None else rows.where(F.col("split") == split)
    return ops.distinct_images(rows.select(*ops.KEY, "label", "height", "width", pack("pixels").alias("pixels")))


def sized_images(spark: SparkSession, folder: str, height: int, width: int) -> DataFrame:
    """Images of one size with a full pixel array; the label may be null.

    Replayed rows are still there. They are exact copies, so jobs drop them from their small results, and no pixels are
    shuffled.
    """
    rows = images(spark, folder).where(
        (F.col("height") == height) & (F.col("width") == width) & F.col("pixels").isNotNull() & px.has_shape())
    return rows.select(*ops.KEY, "label", "height", "width", "pixels")


def stored_model(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> dict:
    """One row of the models table as a parameter dict; fails if the model is not there."""
    found = clf.stored_models(read_table(spark, folder, "models").where(F.col("model_id") == model_id))
    if not found:
        raise KeyError(f"no stored model {model_id!r}")
    return found[0]


def all_models(spark: SparkSession, folder: str) -> list[dict]:
    return clf.stored_models(read_table(spark, folder, "models"))


def idx_records(spark: SparkSession, folder: str, split: str, height: int | None = None,
                width: int | None = None) -> DataFrame:
    """Records of every valid IDX pair of ``split`` (and size), label as decimal text, pixels packed; bad pairs skipped."""
    listing = idx.IdxListing(read_table(spark, folder, "idx_files"))
    chosen = listing.audit.where((F.col("split") == split) & (F.col("status") == "ok"))
    if height is not None:
        chosen = chosen.where((F.col("height") == height) & (F.col("width") == width))
    records = listing.records(statuses=chosen, packed=True)
    return records.select(*ops.KEY, F.col("label").cast("string").alias("label"), "height", "width", "pixels")


# ---------------------------------------------------------------------------------------------------
# Label dictionary, components and network


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled image with its label text and index in the dictionary (most frequent first)."""
    rows = ops.distinct_images(images(spark, folder).where(F.col("label").isNotNull()).select(*ops.KEY, "label"))
    rows = rows.select(*ops.KEY, F.col("label").cast("string").alias("label"))
    lookup = clf.LabelLookup(labels=clf.fit_labels(rows))
    return lookup.transform(rows).select(*ops.KEY, "label", "label_index")


def fitted_components(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K):
    """The top ``k`` components of the 28x28 training images, their eigenvalues and the total variance."""
    with timed("PCA fit"):
        return clf.component_variances(packed_rows(spark, folder, "train"), k, size=28 * 28)


def pca_fit(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """The top ``k`` principal components of the 28x28 training features, one row per component and pixel."""
    pc, _, _ = fitted_components(spark, folder, k)
    rows = [(j, i, float(pc[i, j])) for j in range(pc.shape[1]) for i in range(pc.shape[0])]
    return spark.createDataFrame(rows, "component int, pixel int, loading double")


def pca_explained_variance(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """Eigenvalue and share of the total pixel variance of each of the top ``k`` components."""
    _, values, total = fitted_components(spark, folder, k)
    rows = [(j, float(v), float(v / total) if total else 0.0) for j, v in enumerate(values)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_variance double")


def _stored_stages(spark: SparkSession, folder: str, model_id: str):
    model = stored_model(spark, folder, model_id)
    rows = sized_images(spark, folder, model["height"], model["width"])
    return clf.model_pipeline(model).stages, ops.normalize(rows)


def pca_project(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Images of the stored model's size projected onto its components."""
    stages, rows = _stored_stages(spark, folder, model_id)
    return ops.distinct_images(stages[1].transform(rows).select(*ops.KEY, "principal_features"))


def mlp_predict(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The stored network's most likely class index and class probabilities for every projected image."""
    stages, rows = _stored_stages(spark, folder, model_id)
    scored = stages[2].transform(stages[1].transform(rows))
    return ops.distinct_images(scored.select(*ops.KEY, "label_index_prediction", "probability"))


def label_decode(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The stored model's predicted label text for every image of its size."""
    stages, rows = _stored_stages(spark, folder, model_id)
    scored = stages[3].transform(stages[2].transform(stages[1].transform(rows)))
    return ops.distinct_images(scored.select(*ops.KEY, "label_prediction"))


def mlp_fit(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """Train the classifier on the 28x28 train split; report layers, weight count, iterations and the
    share of t10k images predicted right."""
    with timed("classifier fit"):
        pipeline, info = clf.fit_classifier(packed_rows(spark, folder, "train"), k)
    scored = predict_held_out(pipeline, feature_rows(spark, folder, "t10k"))
    row = scored.agg(F.avg(metrics.correct_flag().cast("double")).alias("a")).first()
    layers = info["layers"]
    weights = sum((a + 1) * b for a, b in zip(layers[:-1], layers[1:]))
    return spark.createDataFrame(
        [(layers, weights, info["iterations"], row["a"])],
        "layers array<int>, weights bigint, iterations int, heldout_accuracy double",
    )


# ---------------------------------------------------------------------------------------------------
# Pipelines: fit, score, save and load


def predict_held_out(pipeline, rows: DataFrame) -> DataFrame:
    """Score ``rows`` (key, label, features) with the label hidden from the pipeline."""
    hidden = rows.withColumnRenamed("label", "_true_label")
    scored = pipeline.transform(hidden)
    return scored.select(*ops.KEY, F.col("_true_label").alias("label"), "label_prediction")


def classifier_fit(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """Fit the four-stage classifier on the 28x28 train split and predict the t10k split with it."""
    with timed("classifier fit"):
        pipeline, _ = clf.fit_classifier(packed_rows(spark, folder, "train"), k)
    return predict_held_out(pipeline, feature_rows(spark, folder, "t10k"))


def score_with(pipeline, rows: DataFrame) -> DataFrame:
    """Every stage's output for ``rows`` (key, label, pixels), label text kept when present."""
    rows = ops.normalize(rows)
    if "label" in rows.columns:
        rows = rows.withColumn("label", F.col("label").cast("string"))
    scored = pipeline.transform(rows)
    return scored.select(*[c for c in SCORE_COLUMNS if c in scored.columns])


def classifier_score(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score every image of the stored model's size with its four-stage pipeline."""
    model = stored_model(spark, folder, model_id)
    rows = sized_images(spark, folder, model["height"], model["width"])
    return ops.distinct_images(score_with(clf.model_pipeline(model), rows))


def save_stored(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, path: str | None = None) -> str:
    """Assemble the stored model as a pipeline and write it to ``path`` (a new folder by default)."""
    path = path or fresh_dir(spark, f"model-{model_id}")
    return clf.save(clf.model_pipeline(stored_model(spark, folder, model_id)), path)


def model_save(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL, path: str | None = None) -> DataFrame:
    """Save the stored model as a pipeline (twice to the same folder, the second replacing the first)
    and describe what was written: model, folder and stage classes."""
    path = save_stored(spark, folder, model_id, path)
    path = save_stored(spark, folder, model_id, path)
    stages = [type(s).__name__ for s in clf.load(path).stages]
    return spark.createDataFrame([(model_id, path, stages)], "model_id string, path string, stages array<string>")


def model_load(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Save the stored model, load it in a separate session and score its images with the loaded pipeline."""
    path = save_stored(spark, folder, model_id)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(path)
    model = stored_model(other, folder, model_id)
    rows = sized_images(other, folder, model["height"], model["width"])
    return ops.distinct_images(score_with(loaded, rows))


def train_and_save(spark: SparkSession, train: DataFrame, name: str, k: int = clf.DEFAULT_K, keep: bool = True):
    """Fit on ``train`` (label, features), which is cached if ``keep`` holds, save to a new folder below the shared one, and load it back."""
    with timed(f"{name} fit"):
        pipeline, info = clf.fit_classifier(train, k, keep=keep)
    path = clf.save(pipeline, fresh_dir(spark, name))
    log.info("%s: %s iterations, saved to %s", name, info["iterations"], path)
    return clf.load(path)


def train_classifier(spark: SparkSession, folder: str, height: int = 28, width: int = 28,
                     k: int = clf.DEFAULT_K) -> DataFrame:
    """Train from the valid train-split IDX pairs, save the pipeline, and predict the t10k-split records."""
    train = idx_records(spark, folder, "train", height, width).select("label", F.col("pixels").alias("features"))
    pipeline = train_and_save(spark, train, "train_classifier", k)
    test = idx_records(spark, folder, "t10k", height, width)
    scored = clf.score_models(test, [clf.as_stored(pipeline, None, height, width)], keep=(*ops.KEY, "label"))
    return scored.select(*ops.KEY, "label", "label_prediction")


def confusion_report(scored: DataFrame, what: str) -> DataFrame:
    """Log the accuracy of ``scored`` in percent with two decimals; return its confusion matrix by label.

    Both come from one aggregation to counts per true and predicted label, so the rows are scored once
    and only that small table (labels x predictions) is kept for the two results.
    """
    counts = scored.groupBy("label", "label_prediction").agg(F.count(F.lit(1)).alias("n")).persist()
    with timed(f"{what} scoring"):
        totals = counts.agg(
            F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).alias("rows"),
            F.sum(F.when(F.col("label") == F.col("label_prediction"), F.col("n"))).alias("correct"),
        ).first()
    rows, correct = totals["rows"] or 0, totals["correct"] or 0
    log.info("%s accuracy: %s", what, "null" if not rows else f"{100.0 * correct / rows:.2f}%")
    cell = F.when(F.col("label_prediction").isin(list(DIGITS)), F.col("label_prediction"))
    matrix = counts.withColumn("_cell", cell).groupBy("label").pivot("_cell", list(DIGITS)).agg(F.sum("n"))
    dense = matrix.select("label", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in DIGITS])
    return dense.orderBy(F.col("label").asc_nulls_first())


def evaluate_classifier(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score the valid t10k-split IDX records with a stored model; return its confusion matrix."""
    model = stored_model(spark, folder, model_id)
    records = idx_records(spark, folder, "t10k", model["height"], model["width"])
    scored = clf.score_models(records, [model], keep=(*ops.KEY, "label"))
    return confusion_report(scored, f"model {model_id} on t10k")


def holdout_evaluation(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """Train on the 28x28 digit images whose id is not a multiple of 5; confusion matrix on the rest."""
    rows = digit_images(spark, folder, None, 28, 28)
    held = F.col("image_id") % 5 == 0
    train = ops.to_features(rows.where(~held))
    with timed("holdout fit"):
        pipeline, _ = clf.fit_classifier(train, k)
    scored = predict_held_out(pipeline, ops.to_features(rows.where(held)))
    return confusion_report(scored, "held-out images")


# ---------------------------------------------------------------------------------------------------
# Stored models over the image table


def batch_score_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score every image with each stored model of its size; write the predictions partitioned by model."""
    rows = images(spark, folder).where(F.col("pixels").isNotNull()).select(*ops.KEY, "height", "width", "pixels")
    # Replays are exact copies, so they are dropped from the small predictions and no pixels are shuffled.
    scored = clf.score_models(rows, all_models(spark, folder)).dropDuplicates(["model_id", *ops.KEY])
    out = out or fresh_dir(spark, "batch_score_images")
    scored.write.mode("overwrite").partitionBy("model_id").parquet(out)
    written = spark.read.schema(scored.schema).parquet(out)  # else ids such as 007 become numbers
    return written.select("model_id", *ops.KEY, "label_index_prediction", "label_prediction", "confidence")


def _model_accuracy(scored: DataFrame, by: list[str]) -> DataFrame:
    correct = (F.col("label_prediction") == F.col("label").cast("string")).cast("long")
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("images"), F.sum(correct).alias("correct"))


def _with_accuracy(counts: DataFrame) -> DataFrame:
    images_ = F.coalesce(F.col("images"), F.lit(0)).cast("long")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("long")
    return (counts.withColumn("images", images_).withColumn("correct", correct)
            .withColumn("accuracy", F.when(images_ > 0, F.lit(100.0) * correct / images_)))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model's accuracy on the t10k digit images of its size, best first."""
    models = all_models(spark, folder)
    rows = images(spark, folder).where(
        (F.col("split") == "t10k") & F.col("label").between(0, 9) & F.col("pixels").isNotNull() & px.has_shape())
    scored = clf.score_models(rows, models, keep=(*ops.KEY, "label")).dropDuplicates(["model_id", *ops.KEY])
    counts = _model_accuracy(scored, ["model_id"])
    ids = spark.createDataFrame([(m["model_id"],) for m in models], "model_id string")
    ranked = _with_accuracy(ids.join(counts, "model_id", "left"))
    return ranked.select("model_id", "images", "correct", "accuracy").orderBy(
        F.col("accuracy").desc_nulls_last(), "model_id")


def shadow_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How each stored candidate would have done on the logged cases of every deployed model.

    A case is a labelled prediction whose image has the candidate's size. Counts tell which of the two was right. Images
    are scored before the join, so only predictions are shuffled.
    """
    models = all_models(spark, folder)
    rows = images(spark, folder).where(F.col("pixels").isNotNull() & px.has_shape())
    scored = clf.score_models(rows, models).dropDuplicates(["model_id", *ops.KEY]).select(
        F.col("model_id").alias("candidate_id"), *ops.KEY, F.col("label_prediction").alias("candidate"))
    log_ = metrics.dedupe_log(read_table(spark, folder, "predictions").select(
        "prediction_id", "model_id", *ops.KEY, "label", "label_prediction"))
    deployed, candidate = F.col("label_prediction") == F.col("label"), F.col("candidate") == F.col("label")
    deployed = F.coalesce(deployed, F.lit(False))
    outcomes = {"both_right": deployed & candidate, "only_deployed_right": deployed & ~candidate,
                "only_candidate_right": ~deployed & candidate, "both_wrong": ~deployed & ~candidate}
    counts = log_.where(F.col("label").isNotNull()).join(scored, ops.KEY).groupBy("model_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("cases"), *(F.count_if(found).alias(name) for name, found in outcomes.items()))
    candidates = F.array(*(F.lit(m["model_id"]) for m in models)).cast("array<string>")
    pairs = read_table(spark, folder, "predictions").select("model_id").distinct().select(
        "model_id", F.explode(candidates).alias("candidate_id"))
    return pairs.join(counts, ["model_id", "candidate_id"], "left").fillna(0, ["cases", *outcomes])


def robustness_by_warp(spark: SparkSession, folder: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """A stored model's t10k accuracy on the unwarped images and under each valid warp recipe."""
    model = stored_model(spark, folder, model_id)
    h, w = int(model["height"]), int(model["width"])
    recipes = warps.valid_recipes(read_table(spark, folder, "warps"))
    rows = packed_digits(spark, folder, "t10k", h, w)
    warped = warps.augment(rows.select(*ops.KEY, "label", "pixels"), recipes, w, h, packed=True)
    warped = warped.withColumn("height", F.lit(h)).withColumn("width", F.lit(w))
    scored = clf.score_models(warped, [model], keep=(*ops.KEY, "warp_id", "op", "label"))
    counts = _model_accuracy(scored, ["warp_id"])
    listed = spark.createDataFrame([(None, None)] + [(r[0], r[1]) for r in recipes], "warp_id bigint, op string")
    joined = listed.join(counts, listed["warp_id"].eqNullSafe(counts["warp_id"]), "left").drop(counts["warp_id"])
    return _with_accuracy(joined).select("warp_id", "op", "images", "correct", "accuracy").orderBy(
        F.col("warp_id").asc_nulls_first())


def train_with_augmentation(spark: SparkSession, folder: str, k: int = clf.DEFAULT_K) -> DataFrame:
    """Train on the augmented 28x28 training table, save the pipeline, and predict the t10k digit images."""
    table = warp_jobs.augment_training_images(spark, folder, packed=True)
    train = table.select(F.col("label").cast("string").alias("label"), F.col("pixels").alias("features"))
    pipeline = train_and_save(spark, train, "train_with_augmentation", k, keep=False)
    test = ops.to_features(digit_images(spark, folder, "t10k", 28, 28))
    return predict_held_out(pipeline, test)
