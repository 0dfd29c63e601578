"""Streaming queries against their batch counterparts, across batch boundaries, stops and restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pixelframe.operators import classifier as clf
from pixelframe.operators import metrics
from pixelframe.sources import ingest
from pixelframe.streaming import idx_ingest as idx_stream
from pixelframe.streaming import predictions as log_streams
from pixelframe.streaming import scoring
from tests.idx_files import images_file, labels_file, listing

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)
LOG = ("prediction_id bigint, model_id string, shard string, image_id bigint, label string, "
       "label_prediction string, probability array<double>, scored_at timestamp")


def _log_rows():
    rows = []
    for i in range(40):
        model = "a" if i % 3 else "b"
        label = str(i % 4)
        pred = label if i % 5 else str((i + 1) % 4)
        rows.append((i, model, "s1", i, label, pred, None, T0 + dt.timedelta(minutes=17 * i)))
    rows.append((100, "a", "s1", 100, None, "1", None, T0))                  # no label: left out
    rows.append((101, "a", "s1", 101, "3", "x", None, T0))                   # prediction outside the classes
    return rows


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_confusion_stream_survives_restart_and_late_retries(spark, tmp_path):
    rows = _log_rows()
    retries = [rows[3], rows[10], rows[41]]                                  # repeated prediction_id
    src = str(tmp_path / "log")
    first = spark.createDataFrame(rows[:20], LOG).coalesce(1)
    first.write.parquet(f"{src}/a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    log_streams.start_confusion_matrix(spark, f"{src}/*", out, ckpt).awaitTermination()
    # the rest of the log, including retries of rows already counted, lands after the stop
    spark.createDataFrame(rows[20:], LOG).coalesce(1).write.parquet(f"{src}/b")
    spark.createDataFrame(retries, LOG).coalesce(1).write.parquet(f"{src}/c")
    log_streams.start_confusion_matrix(spark, f"{src}/*", out, ckpt, files_per_trigger=1).awaitTermination()
    got = log_streams.read_confusion_matrix(spark, out)
    batch = spark.createDataFrame(rows + retries, LOG)
    known = metrics.dedupe_log(batch).where(F.col("label").isNotNull())
    want = metrics.confusion_matrix(known, by=["model_id"])
    assert _sorted(got) == _sorted(want.select(*got.columns))


def test_accuracy_windows_count_late_rows_once(spark, tmp_path):
    rows = _log_rows()
    late = (200, "a", "s1", 200, "1", "1", None, T0 + dt.timedelta(minutes=5))   # scored early, logged last
    src = str(tmp_path / "log")
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame([late, late], LOG).coalesce(1).write.parquet(f"{src}/b")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    log_streams.start_accuracy_windows(spark, f"{src}/*", out, ckpt, files_per_trigger=1).awaitTermination()
    log_streams.start_accuracy_windows(spark, f"{src}/*", out, ckpt).awaitTermination()
    got = {(r["model_id"], r["window_start"]): (r["rows"], r["correct"])
           for r in log_streams.read_accuracy_windows(spark, out).collect()}
    want = {}
    for r in {r[0]: r for r in rows + [late]}.values():
        if r[4] is None:
            continue
        key = (r[1], r[7].replace(minute=0, second=0))
        n, c = want.get(key, (0, 0))
        want[key] = (n + 1, c + (r[4] == r[5]))
    assert got == want


def test_score_stream_matches_batch_and_drops_replays(spark, tmp_path):
    rng = np.random.default_rng(5)
    model = {"model_id": "m", "height": 2, "width": 2, "k": 2, "labels": ["0", "1", "2"], "layers": [2, 4, 3],
             "pc": list(rng.normal(size=8)), "weights": list(rng.normal(size=3 * 4 + 5 * 3))}
    schema = scoring.IMAGE_SCHEMA
    rows = [("s", i, "train", 1, 2, 2, [int(v) for v in rng.integers(0, 256, size=4)], T0, T0) for i in range(12)]
    rows.append(("s", 12, "train", 1, 3, 3, [0] * 9, T0, T0))               # other size: not scored
    rows.append(("s", 13, "train", 1, 2, 2, None, T0, T0))                  # no pixels: not scored
    src = str(tmp_path / "images")
    spark.createDataFrame(rows[:6], schema).coalesce(1).write.parquet(f"{src}/a")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    scoring.start_scoring(spark, f"{src}/*", model, out, ckpt).awaitTermination()
    # a replay of image 2 arrives days later along with the rest
    replay = rows[2][:7] + (T0, T0 + dt.timedelta(days=3))
    spark.createDataFrame(rows[6:] + [replay], schema).coalesce(1).write.parquet(f"{src}/b")
    scoring.start_scoring(spark, f"{src}/*", model, out, ckpt).awaitTermination()
    got = scoring.read_predictions(spark, out)
    want = clf.score_models(spark.createDataFrame(rows, schema), [model])
    assert got.count() == 12
    assert _sorted(got) == _sorted(want.select(*got.columns))


def _idx_files():
    rng = np.random.default_rng(9)
    root = "/landing/idx/site/day=002"
    imgs = [rng.integers(0, 256, size=4) for _ in range(3)]
    return {
        f"{root}/drop-0/train-labels-idx1-ubyte": labels_file([1, 2, 3]),
        f"{root}/drop-0/train-images-idx3-ubyte": images_file(imgs, 2, 2),
        f"{root}/drop-1/t10k-labels-idx1-ubyte": labels_file([4]),
        f"{root}/drop-1/t10k-images-idx3-ubyte": images_file(imgs[:1], 2, 2),
        f"{root}/drop-2/train-labels-idx1-ubyte": labels_file([1, 2]),
        f"{root}/drop-2/train-images-idx3-ubyte": images_file(imgs[:1], 2, 2),   # counts differ
        f"{root}/drop-3/train-labels-idx1-ubyte": labels_file([5]),               # partner never lands
    }


def test_batch_ingest_is_idempotent(spark, tmp_path):
    files = listing(spark, _idx_files())
    out = str(tmp_path / "table")
    ingest.ingest(spark, files, out)
    first = _sorted(ingest.read_table(spark, out))
    ingest.ingest(spark, files, out)
    assert _sorted(ingest.read_table(spark, out)) == first
    assert len(first) == 4
    assert {r[1] for r in first} == {"train", "t10k"}
    statuses = {r["shard"].split("/")[-2]: r["status"] for r in ingest.quarantine(spark, out).collect()}
    assert statuses == {"drop-2": "count_mismatch", "drop-3": "missing_file"}


def test_stream_ingest_holds_half_pairs(spark, tmp_path):
    files = _idx_files()
    paths = list(files)
    # the images file of drop-0 lands only in the last batch
    order = [p for p in paths if "drop-0/train-images" not in p] + [paths[1]]
    src = str(tmp_path / "landing")
    frame = listing(spark, files)
    for n, p in enumerate(order):
        frame.where(F.col("path") == p).coalesce(1).write.parquet(f"{src}/f{n:02d}")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    idx_stream.start_ingest(spark, f"{src}/*", out, ckpt, files_per_trigger=2).awaitTermination()
    idx_stream.start_ingest(spark, f"{src}/*", out, ckpt).awaitTermination()
    batch_out = str(tmp_path / "batch")
    ingest.ingest(spark, frame, batch_out)
    assert _sorted(ingest.read_table(spark, out)) == _sorted(ingest.read_table(spark, batch_out))
    idx_stream.report_pending(spark, out, ckpt)
    report = {r["shard"].split("/")[-2]: r["status"] for r in ingest.quarantine(spark, out).collect()}
    assert report == {"drop-2": "count_mismatch", "drop-3": "missing_file"}
    # Decided files have left the state; only the half pair is carried on, and its partner completes it.
    state = spark.read.format("statestore").load(ckpt).select("key.shard").collect()
    assert [r.shard.split("/")[-2] for r in state] == ["drop-3"]
    partner = {"/landing/idx/site/day=002/drop-3/train-images-idx3-ubyte": images_file([[1, 2, 3, 4]], 2, 2)}
    listing(spark, partner).write.parquet(f"{src}/late")
    idx_stream.start_ingest(spark, f"{src}/*", out, ckpt).awaitTermination()
    assert ingest.read_table(spark, out).where("shard like '%drop-3%'").count() == 1
    assert idx_stream.pending(spark, out, ckpt).count() == 0


def test_pending_before_any_batch(spark, tmp_path):
    assert idx_stream.pending(spark, str(tmp_path / "out"), str(tmp_path / "checkpoint")).count() == 0
