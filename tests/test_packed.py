"""Packed pixels: components, warps and scores from them equal those from arrays."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelframe.functions.packed import pack
from pixelframe.operators import classifier as clf
from pixelframe.operators import large_components as lc
from pixelframe.plans import classifier_jobs

# made-up images of 3x4 pixels
IMAGES = np.random.default_rng(4).integers(0, 256, (700, 12)) * np.arange(1, 13) // 12


@pytest.fixture(scope="module")
def table(spark):
    rows = [("a", i, i % 3, 3, 4, row.tolist()) for i, row in enumerate(IMAGES)]
    return spark.createDataFrame(rows, "shard string, image_id long, label int, height int, width int, pixels array<int>")


def test_pack_keeps_null_and_empty_images_and_refuses_other_values(spark):
    rows = spark.createDataFrame([(0, [1, 255]), (1, None), (2, []), (3, [7])], "id int, pixels array<int>").coalesce(1)
    assert [r[0] for r in rows.select(pack()).collect()] == [b"\x01\xff", None, b"", b"\x07"]
    with pytest.raises(Exception, match="256"):
        spark.createDataFrame([([256],)], "pixels array<int>").select(pack()).collect()


def test_variances_of_packed_images(table):
    pc, values, total = clf.component_variances(table.select(pack().alias("features")), 4)
    exact, vectors = np.linalg.eigh(np.cov(IMAGES.T / 255))
    assert np.allclose(values, exact[::-1][:4], rtol=1e-12) and np.isclose(total, exact.sum(), rtol=1e-12)
    assert np.allclose(pc, clf.signed_components(vectors[:, ::-1][:, :4]), atol=1e-9)


def test_component_table_is_learned_without_feature_vectors(spark, small, monkeypatch):
    monkeypatch.setattr(classifier_jobs, "feature_rows", None)
    found = classifier_jobs.pca_fit(spark, small, k=3)
    norms = found.groupBy("component").agg(F.sum(F.col("loading") ** 2).alias("n")).collect()
    assert len(norms) == 3 and all(abs(r.n - 1) < 1e-9 for r in norms)


def test_beyond_the_largest_covariance_components_come_from_passes(table, monkeypatch):
    monkeypatch.setattr(clf, "COVARIANCE_PIXELS", 11)
    monkeypatch.setattr(clf, "fold_sums", None)
    values = clf.component_variances(table.select(pack().alias("features")), 4)[1]
    assert np.allclose(values, np.linalg.eigvalsh(np.cov(IMAGES.T / 255))[::-1][:4], rtol=0.01)


def test_large_images_lie_in_small_row_groups(spark, table, tmp_path):
    lc.write_images(table.select(pack().alias("pixels")).coalesce(1), f"{tmp_path}/images")
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "images").glob("*.parquet")]
    sizes = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) == 700 and max(sizes) <= lc.GROUP_ROWS


def test_batches_follow_the_size_of_an_image(spark):
    before = spark.conf.get(lc.BATCH_SETTING)
    with lc.batches_of(spark, 512 * 512):
        assert int(spark.conf.get(lc.BATCH_SETTING)) * 512 * 512 <= lc.BATCH_BYTES
    assert spark.conf.get(lc.BATCH_SETTING) == before
