"""Exported IDX files: exact bytes, order over tasks, replacement, and reading them back."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from pixelframe.plans import idx_jobs
from pixelframe.sources.idx_folder import load_idx_folder
from tests.idx_files import images_file, labels_file

SCHEMA = ("shard string, image_id bigint, split string, label int, height int, width int, pixels array<int>, "
          "captured_at timestamp")


@pytest.fixture(scope="module")
def images():
    draw = random.Random(5)
    rows = []
    for i in range(600):
        split, (h, w) = draw.choice(["train", "t10k"]), draw.choice([(2, 3), (4, 4)])
        rows.append((draw.choice(["a", "b", "é", "Z"]) + split + str(h), i * 7 % 601, split, i % 10, h, w,
                     [draw.randrange(256) for _ in range(h * w)], dt.datetime(2026, 3, 1)))
    bad = [("x", 1, "train", 1, 2, 2, None), ("x", 2, "train", 1, 2, 2, [1]), ("x", 3, "train", None, 2, 2, [1] * 4),
           ("x", 4, "train", 11, 2, 2, [1] * 4), ("x", 5, "other", 1, 2, 2, [1] * 4), ("x", 6, "train", 1, 2, 2, [256] * 4)]
    return rows + rows[:80] + [(*b, dt.datetime(2026, 3, 1)) for b in bad], rows


def test_files_hold_all_clean_images_in_order(spark, tmp_path, images):
    given, clean = images
    spark.createDataFrame(given, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/labelled_images.parquet")
    out = tmp_path / "out"
    got = {r.path: r for r in idx_jobs.export_idx_dataset(spark, str(tmp_path), str(out)).collect()}
    want = {}
    for split in ("train", "t10k"):
        for h, w in ((2, 3), (4, 4)):
            own = sorted((r for r in clean if (r[2], r[4]) == (split, h)), key=lambda r: (r[0].encode(), r[1]))
            want[f"{h}x{w}/{split}-labels-idx1-ubyte"] = len(own), labels_file([r[3] for r in own])
            want[f"{h}x{w}/{split}-images-idx3-ubyte"] = len(own), images_file([r[6] for r in own], h, w)
    assert got.keys() == want.keys()
    for path, (records, data) in want.items():
        assert (out / path).read_bytes() == data
        assert got[path][1:] == (records, len(data), hashlib.sha256(data).hexdigest())
    # A rerun replaces the files with the same, and nothing else is left there.
    again = idx_jobs.export_idx_dataset(spark, str(tmp_path), str(out)).collect()
    assert {r.path: r for r in again} == got
    assert {str(p.relative_to(out)) for p in out.rglob("*") if p.is_file()} == want.keys()
    assert load_idx_folder(spark, str(out)).count() == len(clean)


def test_no_images_give_no_files(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/labelled_images.parquet")
    assert idx_jobs.export_idx_dataset(spark, str(tmp_path)).collect() == []
