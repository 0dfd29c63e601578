"""Classification metrics over prediction tables: accuracy, confusion matrices and per-class scores.

Every function takes a DataFrame with a true ``label`` and a ``label_prediction`` column, both text, and
returns a small aggregated DataFrame. All work is partial/final hash aggregation; the class list is always
passed explicitly so a pivot never needs a discovery job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The digit classes, as text, that confusion matrices report on by default.
DIGITS = tuple(str(d) for d in range(10))


def dedupe_log(predictions: DataFrame, key: str = "prediction_id") -> DataFrame:
    """Drop logging retries: rows repeating ``key`` are exact copies and count once.

    ``dropDuplicates`` on one key is a hash aggregate with map-side combine, so a hot key never reaches
    one task whole.
    """
    return predictions.dropDuplicates([key])


def correct_flag(label: str = "label", prediction: str = "label_prediction"):
    """1 when the prediction equals the label exactly as text, else 0 (null label gives null)."""
    return (F.col(prediction) == F.col(label)).cast("long")


def accuracy_table(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                   prediction: str = "label_prediction") -> DataFrame:
    """Rows with a known label, correct ones among them and their percentage, per group ``by``.

    Rows with a null label are left out; ``accuracy`` is null when a group has no labelled row.
    """
    known = F.col(label).isNotNull()
    rows = F.count(F.when(known, 1)).alias("rows")
    correct = F.coalesce(F.sum(F.when(known, correct_flag(label, prediction))), F.lit(0)).cast("long")
    out = scored.groupBy(*by).agg(rows, correct.alias("correct"))
    return out.withColumn(
        "accuracy",
        F.when(F.col("rows") > 0, F.col("correct") * 100.0 / F.col("rows")).cast("double"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "label_prediction") -> float | None:
    """Percentage of labelled rows predicted correctly, as one number on the driver."""
    row = accuracy_table(scored, (), label, prediction).first()
    return None if row is None else row["accuracy"]


def confusion_pivot(scored: DataFrame, classes: Sequence[str] = DIGITS, by: Sequence[str] = (),
                    label: str = "label", prediction: str = "label_prediction") -> DataFrame:
    """Counts per true label (rows) and predicted class (one column per class); empty cells are null.

    Each label that occurs gets a row, even when none of its predictions is a class. The class list is
    given to ``pivot`` so Spark plans one aggregation without a distinct-values job.
    """
    classes = [str(c) for c in classes]
    keys = [*by, label]
    # Predictions outside the class list still give their label a row, but fill no cell.
    in_class = F.col(prediction).isin(classes)
    pivoted = (
        scored.select(*keys, F.when(in_class, F.col(prediction)).alias("_cell"))
        .groupBy(*keys)
        .pivot("_cell", classes)
        .count()
    )
    return pivoted.select(*keys, *[F.col(f"`{c}`").cast("long").alias(c) for c in classes])


def confusion_matrix(scored: DataFrame, classes: Sequence[str] = DIGITS, by: Sequence[str] = (),
                     label: str = "label", prediction: str = "label_prediction", fill: int = 0) -> DataFrame:
    """The confusion pivot with empty cells set to ``fill`` (0 by default)."""
    classes = [str(c) for c in classes]
    return confusion_pivot(scored, classes, by, label, prediction).na.fill(fill, subset=classes)


def order_by_label(matrix: DataFrame, label: str = "label") -> DataFrame:
    """Number matrix rows by their label as text, nulls first, from 0, and sort by that position.

    The matrix has one row per label, so the global window runs over a handful of rows.
    """
    w = Window.orderBy(F.col(label).asc_nulls_first())
    ranked = matrix.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    return ranked.select("position", *matrix.columns).orderBy("position")


def per_class_metrics(scored: DataFrame, classes: Sequence[str] = DIGITS, by: Sequence[str] = (),
                      label: str = "label", prediction: str = "label_prediction") -> DataFrame:
    """Support, predicted count, hits, precision, recall and F1 for each class, per group ``by``.

    Every group that has any row gets one row per class. Only rows with a known label are counted. The
    counts come from a single aggregation over (group, true label, predicted label); exploding each
    aggregated cell into the two classes it touches keeps all later work on the tiny aggregate.
    A ratio with a zero denominator is null.
    """
    classes = [str(c) for c in classes]
    cls_array = F.array(*[F.lit(c) for c in classes])
    groups = scored.select(*by).distinct().select(*by, F.explode(cls_array).alias("class"))
    cells = (
        scored.where(F.col(label).isNotNull())
        .groupBy(*by, F.col(label).alias("_t"), F.col(prediction).alias("_p"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Each cell counts towards the support of its true class and the predictions of its predicted class.
    touched = cells.select(
        *by, "_n", F.explode(F.array_distinct(F.array("_t", "_p"))).alias("class"),
        "_t", "_p",
    )
    counts = touched.groupBy(*by, "class").agg(
        F.sum(F.when(F.col("_t") == F.col("class"), F.col("_n")).otherwise(0)).alias("support"),
        F.sum(F.when(F.col("_p") == F.col("class"), F.col("_n")).otherwise(0)).alias("predicted"),
        F.sum(F.when((F.col("_t") == F.col("class")) & (F.col("_p") == F.col("class")), F.col("_n"))
              .otherwise(0)).alias("true_positive"),
    )
    out = groups.join(counts, [*by, "class"], "left")
    tp = F.coalesce(F.col("true_positive"), F.lit(0)).cast("long")
    sup = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    pred = F.coalesce(F.col("predicted"), F.lit(0)).cast("long")
    out = out.select(
        *by, "class",
        sup.alias("support"), pred.alias("predicted"), tp.alias("true_positive"),
    )
    out = out.withColumn("precision", F.when(F.col("predicted") > 0, F.col("true_positive") / F.col("predicted")))
    out = out.withColumn("recall", F.when(F.col("support") > 0, F.col("true_positive") / F.col("support")))
    denom = F.col("precision") + F.col("recall")
    return out.withColumn(
        "f1", F.when(denom > 0, 2 * F.col("precision") * F.col("recall") / denom).cast("double")
    )


def top_confusions(scored: DataFrame, n: int = 3, by: Sequence[str] = (), label: str = "label",
                   prediction: str = "label_prediction") -> DataFrame:
    """The ``n`` most frequent (true, predicted) mistakes per group, ranked from 1.

    Ties go to the smaller label, then the smaller prediction, as text. The window ranks the small
    per-pair aggregate, partitioned by group, never the raw rows.
    """
    wrong = scored.where(F.col(label).isNotNull() & ~F.col(prediction).eqNullSafe(F.col(label)))
    pairs = wrong.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("mistakes"))
    w = Window.partitionBy(*by).orderBy(F.col("mistakes").desc(), F.col(label).asc(), F.col(prediction).asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(*by, "rank", label, prediction, "mistakes")


def review_thresholds(scored: DataFrame, target: float = 90.0, steps: int = 200) -> DataFrame:
    """Per ``model_id`` the lowest confidence from which at least ``target`` percent of its labelled rows are right.

    ``scored`` holds ``model_id, label, label_prediction, probability``; the confidence is the largest usable probability.
    Rows are counted per confidence first. Running totals then go over ``steps`` ranges of about equally many rows in each
    model, and within each range, so that no task sorts all rows of a model.
    """
    usable = F.filter("probability", lambda p: p.isNotNull() & ~F.isnan(p))
    rows = scored.select("model_id", F.col("label").isNotNull().alias("known"), correct_flag().cast("long").alias("right"),
                         F.array_max(usable).alias("confidence"))
    known = rows.where("known and confidence is not null")
    marks = [(i + 1) / steps for i in range(steps - 1)]
    ranges = known.groupBy("model_id").agg(F.percentile_approx("confidence", marks).alias("marks"))
    counts = known.groupBy("model_id", "confidence").agg(F.count("*").alias("n"), F.sum("right").alias("right"))
    counts = counts.join(F.broadcast(ranges), "model_id").withColumn(
        "range", F.size(F.filter("marks", lambda mark: mark <= F.col("confidence")))).drop("marks")
    above = Window.partitionBy("model_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("model_id", "range").agg(F.sum("n").alias("n"), F.sum("right").alias("right")).select(
        "model_id", "range", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("n", "right")))
    within = Window.partitionBy("model_id", "range").orderBy(F.desc("confidence")).rowsBetween(Window.unboundedPreceding, 0)
    running = counts.join(offsets, ["model_id", "range"]).select(
        "model_id", F.col("confidence").alias("threshold"), (F.sum("n").over(within) + F.col("n_above")).alias("accepted"),
        (F.sum("right").over(within) + F.col("right_above")).alias("correct"))
    enough = F.lit(100) * F.col("correct") >= F.lit(target) * F.col("accepted")
    best = running.where(enough).groupBy("model_id").agg(F.min(F.struct("threshold", "accepted", "correct")).alias("best"))
    models = rows.groupBy("model_id").agg(F.count_if("known").alias("labelled"))
    return models.join(best, "model_id", "left").select(
        "model_id", "labelled", "best.threshold", *(F.coalesce(f"best.{c}", F.lit(0)).alias(c) for c in ("accepted", "correct")))
