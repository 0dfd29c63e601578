"""Components of large images against an exact decomposition of small ones."""

from __future__ import annotations

import numpy as np
import pytest

from pixelframe.operators import large_components as lc
from pixelframe.operators.classifier import signed_components


def made_up(count: int, pixels: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    shapes = rng.random((12, pixels)) * 0.8 ** np.arange(12)[:, None]
    return np.clip(rng.standard_normal((count, 12)) @ shapes * 40 + 120 + rng.normal(0, 2, (count, pixels)), 0, 255).astype(int)


@pytest.mark.parametrize("kind", ["array<int>", "binary"])
def test_components_equal_an_exact_decomposition(spark, tmp_path, kind):
    images = made_up(300, 900)
    values = [(i, bytearray(row.astype("uint8").tobytes()) if kind == "binary" else row.tolist()) for i, row in enumerate(images)]
    table = spark.createDataFrame(values, f"id int, pixels {kind}").repartition(5).persist()
    found = lc.fit_large_components(table, k=5)
    exact, vectors = np.linalg.eigh(np.cov(images.T / 255))
    assert np.allclose(found.eigenvalues, exact[::-1][:5], rtol=0.01)
    assert np.isclose(found.total, exact.sum(), rtol=1e-4)
    assert np.allclose(found.vectors, signed_components(vectors[:, ::-1][:, :5]), atol=0.02)

    lc.save_components(spark, found, f"{tmp_path}/components")
    others = table.unionByName(spark.createDataFrame([(-1, None), (-2, values[0][1][:7])], table.schema))
    scores = {r.id: r.principal_features for r in lc.project_large(others, f"{tmp_path}/components").collect()}
    assert scores.pop(-1) is None and scores.pop(-2) is None
    assert np.allclose([scores[i] for i in range(300)], images / 255 @ found.vectors, atol=1e-3)


def test_small_numbers_of_images_and_pixels(spark):
    table = spark.createDataFrame([([0, 255, 0],), ([255, 255, 0],)], "pixels array<int>")
    assert lc.fit_large_components(table.limit(1)) is None
    assert np.allclose(lc.fit_large_components(table).eigenvalues, [0.5, 0, 0])
    mixed = table.unionByName(spark.createDataFrame([([1],)], table.schema))
    with pytest.raises(Exception, match="differ in size"):
        lc.fit_large_components(mixed)
