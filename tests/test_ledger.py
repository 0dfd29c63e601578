"""Numbered records under overlapping writers, and the register of the model in use."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pixelframe.operators import classifier as clf
from pixelframe.sources import ledger, model_register


def test_overlapping_writers_get_numbers_of_their_own(spark, tmp_path):
    folder = f"{tmp_path}/list"
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda i: ledger.add_record(spark, folder, lambda n: {"n": n, "i": i}), range(24)))
    assert sorted(numbers) == list(range(1, 25))
    rows = ledger.read_records(spark, folder, "n int, i int").collect()
    assert sorted((r.n, r.i) for r in rows) == sorted(zip(numbers, range(24)))


def test_a_stop_before_the_record_leaves_the_earlier_model(spark, tmp_path, monkeypatch):
    model = lambda label: clf.assemble([label], 1, [1.0], [1, 1], [0.0, 0.0])
    label = lambda: model_register.current_model(spark, str(tmp_path)).stages[0].getOrDefault("labels")
    assert model_register.promote(spark, str(tmp_path), model("a"), "first") == 1
    with monkeypatch.context() as patch:
        patch.setattr(model_register, "add_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            model_register.promote(spark, str(tmp_path), model("b"))
    assert label() == ["a"]
    assert model_register.promote(spark, str(tmp_path), model("c")) == 2
    assert label() == ["c"]
