"""Unusual inputs: zero-size images, shrinking warps, many models or recipes, and interrupted ingest runs."""

from __future__ import annotations

import numpy as np

from idx_files import images_file, labels_file, listing
from pixelframe.operators import classifier as clf
from pixelframe.sources import idx, idx_folder, ingest

PAIR = "/landing/idx/a/day=001/drop-1/train"


def pair_files(labels, images, height, width, name=PAIR):
    return {f"{name}-labels-idx1-ubyte": labels_file(labels),
            f"{name}-images-idx3-ubyte": images_file(images, height, width)}


def test_images_without_pixels_are_records(spark):
    files = listing(spark, pair_files([1, 2, 3], [[], [], []], 0, 28))
    rows = sorted(idx.IdxListing(files).records().collect(), key=lambda r: r.image_id)
    assert [(r.label, r.pixels) for r in rows] == [(1, []), (2, []), (3, [])]


def test_a_large_pair_is_decoded_by_several_tasks(spark):
    count = 2 * idx.CHUNK_BYTES // 784 + 2
    images = np.zeros((count, 784), "uint8")
    records = idx.IdxListing(listing(spark, pair_files([0] * count, images, 28, 28))).records()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = records.select("image_id").rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == count and sum(size > 0 for size in sizes) > 1


def test_loads_a_split_from_real_files(spark, tmp_path):
    for name, content in pair_files([5, 6, 7], np.arange(12).reshape(3, 4), 2, 2, "train").items():
        (tmp_path / name).write_bytes(content)
    rows = idx_folder.load_idx_folder(spark, str(tmp_path), "train", max_records=2).orderBy("image_id").collect()
    assert [(r.label, r.pixels) for r in rows] == [(5, [0, 1, 2, 3]), (6, [4, 5, 6, 7])]
    named = sorted((str(p) for p in tmp_path.iterdir()), reverse=True)
    assert idx_folder.load_idx_files(spark, *named).count() == 3


def test_models_beyond_one_group_all_score(spark, monkeypatch):
    monkeypatch.setattr(clf, "GROUP_PARAMETERS", 20)
    model = dict(height=1, width=2, k=1, labels=["0", "1"], layers=[1, 2], pc=[1.0, -1.0], weights=[1.0, -1.0, 0.0, 0.0])
    images = spark.createDataFrame([("s", 1, 1, 2, [255, 0]), ("s", 2, 1, 2, [0, 255])],
                                   "shard string, image_id long, height int, width int, pixels array<int>")
    models = [dict(model, model_id=f"{i:03}") for i in range(7)]
    rows = clf.score_models(images, models).collect()
    assert {(r.model_id, r.image_id): r.label_prediction for r in rows} == {
        (m["model_id"], i): str(i - 1) for m in models for i in (1, 2)}


def test_a_stopped_run_is_redone_once(spark, tmp_path):
    out = str(tmp_path / "table")
    files = {}
    for name in "abc":
        files |= pair_files([1, 2], np.ones((2, 4)), 2, 2, f"/landing/idx/{name}/day=001/drop-1/train")
    listed = listing(spark, files)
    # A run that stopped amid its shard list: records and part of the list exist, the commit doesn't.
    shard = "/landing/idx/a/day=001/drop-1/train"
    spark.createDataFrame([(shard, "train", "ok")], "shard string, split string, status string").write.parquet(
        f"{out}/decided/run=stopped")
    ingest.ingest(spark, listed, out)
    ingest.ingest(spark, listed, out)
    keys = [(r.shard, r.image_id) for r in ingest.read_table(spark, out).collect()]
    assert len(keys) == len(set(keys)) == 6
