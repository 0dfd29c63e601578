"""Loading real IDX files: folders, files with any names, limits, and reading one file in several tasks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.sources import idx, idx_folder
from tests.idx_files import gz, images_file, labels_file, listing
from tests.test_idx import ROOT, _files


@pytest.fixture(scope="module")
def files():
    return _files()


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    root = tmp_path_factory.mktemp("landed")
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{root}{path}"), exist_ok=True)
        with open(f"{root}{path}", "wb") as file:
            file.write(content)
    (root / "notes.txt").write_text("not an IDX file")
    return str(root)


def rows(frame, *names):
    return sorted(tuple(r[n] for n in names) for r in frame.collect())


def test_a_folder_gives_the_records_of_its_listing(spark, files, folder):
    names = ("shard", "image_id", "label", "height", "width", "pixels")
    want = rows(idx.IdxListing(listing(spark, files)).records(), *names)
    for at in (folder, f"file://{folder}/"):
        got = idx_folder.load_idx_folder(spark, at)
        assert rows(got, *names) == want
    assert rows(got, "shard", "split")[0] == (f"{ROOT}/drop-0/train", "train")


def test_split_and_limit(spark, folder):
    got = idx_folder.load_idx_folder(spark, folder, split="t10k", max_records=2)
    assert rows(got, "shard", "image_id") == [(f"{ROOT}/drop-1/t10k", 0), (f"{ROOT}/drop-1/t10k", 1)]
    assert idx_folder.load_idx_folder(spark, folder, max_records=0).collect() == []
    assert idx_folder.load_idx_folder(spark, f"{folder}{ROOT}/drop-4").collect() == []


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(idx, "CHUNK_BYTES", 100 * 16)
    images = np.random.default_rng(1).integers(0, 256, (1_000, 16))
    (tmp_path / "a.labels").write_bytes(labels_file([i % 251 for i in range(1_000)]))
    (tmp_path / "b.images").write_bytes(images_file(images, 4, 4))
    named = [str(tmp_path / "a.labels"), str(tmp_path / "b.images")]
    got = idx_folder.load_idx_files(spark, *named).withColumn("task", F.spark_partition_id())
    assert got.select("task").distinct().count() > 3
    assert rows(got, "image_id", "label", "pixels") == [(i, i % 251, images[i].tolist()) for i in range(1_000)]
    few = idx_folder.load_idx_files(spark, *named, max_records=150)
    assert few.rdd.getNumPartitions() == 2 and few.count() == 150


def test_two_named_files_must_be_a_valid_pair(spark, tmp_path):
    (tmp_path / "one.gz").write_bytes(gz(labels_file([7, 8])))
    (tmp_path / "two").write_bytes(images_file(np.ones((2, 4), "uint8"), 2, 2))
    (tmp_path / "three").write_bytes(images_file(np.ones((3, 4), "uint8"), 2, 2))
    labels, two, three = (str(tmp_path / name) for name in ("one.gz", "two", "three"))
    assert rows(idx_folder.load_idx_files(spark, labels, two), "label", "pixels") == [(7, [1] * 4), (8, [1] * 4)]
    for images, status in ((three, "count_mismatch"), (labels, "short_header"), (f"{two}-gone", "missing_file")):
        with pytest.raises(idx_folder.InvalidPairError, match=status):
            idx_folder.load_idx_files(spark, labels, images)
