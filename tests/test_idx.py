"""IDX decoding: headers, audits and records against made-up files with every kind of defect."""

from __future__ import annotations

import io

import numpy as np
import pytest

from pixelframe.plans import idx_jobs
from pixelframe.sources import idx
from pixelframe.sources.idx_folder import InvalidPairError
from tests.idx_files import decode_pair, gz, images_file, labels_file, listing

ROOT = "/landing/idx/site/day=001"
rng = np.random.default_rng(7)


def _imgs(n, h, w):
    return [rng.integers(0, 256, size=h * w) for _ in range(n)]


def _files():
    good_imgs = _imgs(5, 28, 28)
    wide = _imgs(3, 1, 200)
    f = {}
    f[f"{ROOT}/drop-0/train-labels-idx1-ubyte"] = labels_file([0, 9, 200, 3, 255])
    f[f"{ROOT}/drop-0/train-images-idx3-ubyte"] = images_file(good_imgs, 28, 28)
    f[f"{ROOT}/drop-1/t10k-labels-idx1-ubyte.gz"] = gz(labels_file([1, 2, 3]))
    f[f"{ROOT}/drop-1/t10k-images-idx3-ubyte.gz"] = gz(images_file(wide, 1, 200))
    # swapped sides: each file holds the other's magic
    f[f"{ROOT}/drop-2/train-labels-idx1-ubyte"] = images_file(_imgs(2, 2, 2), 2, 2)
    f[f"{ROOT}/drop-2/train-images-idx3-ubyte"] = labels_file([1, 2, 3, 4, 5, 6, 7, 8])
    # counts differ by exactly 65536, each file consistent with its own count
    f[f"{ROOT}/drop-3/train-labels-idx1-ubyte"] = labels_file([1])
    f[f"{ROOT}/drop-3/train-images-idx3-ubyte"] = images_file([[0] * 4] * 65537, 2, 2)
    # payload cut short, and one byte too long
    f[f"{ROOT}/drop-4/train-labels-idx1-ubyte"] = labels_file([1, 2, 3])
    f[f"{ROOT}/drop-4/train-images-idx3-ubyte"] = images_file(_imgs(3, 4, 4), 4, 4)[:-5]
    f[f"{ROOT}/drop-5/train-labels-idx1-ubyte"] = labels_file([1, 2]) + b"\x00"
    f[f"{ROOT}/drop-5/train-images-idx3-ubyte"] = images_file(_imgs(2, 4, 4), 4, 4)
    # header cut short, empty labels file, missing labels file
    f[f"{ROOT}/drop-6/train-labels-idx1-ubyte"] = labels_file([1])
    f[f"{ROOT}/drop-6/train-images-idx3-ubyte"] = images_file(_imgs(1, 4, 4), 4, 4)[:11]
    f[f"{ROOT}/drop-7/train-labels-idx1-ubyte"] = b""
    f[f"{ROOT}/drop-7/train-images-idx3-ubyte"] = images_file(_imgs(1, 4, 4), 4, 4)
    f[f"{ROOT}/drop-8/train-images-idx3-ubyte.gz"] = gz(images_file(_imgs(1, 4, 4), 4, 4))
    # a valid pair with no records, and a gzip stream that is not gzip (made-up corruption)
    f[f"{ROOT}/drop-9/train-labels-idx1-ubyte"] = labels_file([])
    f[f"{ROOT}/drop-9/train-images-idx3-ubyte"] = images_file([], 20, 20)
    f[f"{ROOT}/drop-10/t10k-labels-idx1-ubyte.gz"] = b"\x1f\x8b not really gzip"
    f[f"{ROOT}/drop-10/t10k-images-idx3-ubyte.gz"] = gz(images_file(_imgs(1, 2, 2), 2, 2))
    # counts that differ, lengths consistent with each count
    f[f"{ROOT}/drop-11/train-labels-idx1-ubyte"] = labels_file([4, 4])
    f[f"{ROOT}/drop-11/train-images-idx3-ubyte"] = images_file(_imgs(3, 2, 2), 2, 2)
    return f


EXPECTED_STATUS = {
    "drop-0/train": "ok", "drop-1/t10k": "ok", "drop-2/train": "bad_magic", "drop-3/train": "count_mismatch",
    "drop-4/train": "bad_length", "drop-5/train": "bad_length", "drop-6/train": "short_header",
    "drop-7/train": "short_header", "drop-8/train": "missing_file", "drop-9/train": "ok",
    "drop-10/t10k": "short_header", "drop-11/train": "count_mismatch",
}


@pytest.fixture(scope="module")
def files():
    return _files()


@pytest.fixture(scope="module")
def view(spark, files):
    return idx.IdxListing(listing(spark, files))


def test_audit_statuses(view):
    got = {r["shard"][len(ROOT) + 1:]: r["status"] for r in view.audit.collect()}
    assert got == EXPECTED_STATUS


def test_audit_split_and_sizes(view):
    rows = {r["shard"][len(ROOT) + 1:]: r for r in view.audit.collect()}
    assert rows["drop-1/t10k"]["split"] == "t10k"
    assert (rows["drop-1/t10k"]["height"], rows["drop-1/t10k"]["width"]) == (1, 200)
    assert rows["drop-8/train"]["labels_count"] is None
    assert (rows["drop-3/train"]["labels_count"], rows["drop-3/train"]["images_count"]) == (1, 65537)


def test_headers_are_unsigned_and_null_when_short(view):
    heads = {r["path"]: r for r in view.headers.collect()}
    empty = heads[f"{ROOT}/drop-7/train-labels-idx1-ubyte"]
    assert empty["magic"] is None and empty["count"] is None and empty["bytes"] == 0
    cut = heads[f"{ROOT}/drop-6/train-images-idx3-ubyte"]
    assert cut["magic"] == 2051 and cut["count"] == 1 and cut["height"] is None and cut["width"] is None
    lab = heads[f"{ROOT}/drop-0/train-labels-idx1-ubyte"]
    assert lab["height"] is None and lab["count"] == 5
    zipped = heads[f"{ROOT}/drop-1/t10k-images-idx3-ubyte.gz"]
    assert zipped["gzipped"] and zipped["bytes"] == 16 + 3 * 200


def test_magic_check_flags_swapped_files(view):
    got = {r["path"].split("/")[-2] + "/" + r["path"].split("/")[-1][:5]: (r["expected"], r["found"], r["status"])
           for r in idx.magic_check(view.headers).collect()}
    assert got["drop-2/train"] in {(2049, 2051, "bad_magic"), (2051, 2049, "bad_magic")}
    assert got["drop-7/train"] in {(2049, None, "short_header"), (2051, 2051, "ok")}


def test_pair_check_compares_whole_counts(view):
    got = {r["shard"][len(ROOT) + 1:]: r["status"] for r in idx.pair_check(view.pairs).collect()}
    assert got["drop-3/train"] == "count_mismatch"
    assert got["drop-8/train"] == "missing"
    assert got["drop-7/train"] == "missing"
    assert got["drop-2/train"] == "count_mismatch"
    assert got["drop-0/train"] == "ok"


def test_records_match_plain_decoder(view, files):
    got = sorted((r["shard"], r["image_id"], r["label"], r["height"], r["width"], r["pixels"])
                 for r in view.records().collect())
    want = []
    for drop, name, zipped in (("drop-0", "train", False), ("drop-1", "t10k", True)):
        suffix = ".gz" if zipped else ""
        lab = files[f"{ROOT}/{drop}/{name}-labels-idx1-ubyte{suffix}"]
        img = files[f"{ROOT}/{drop}/{name}-images-idx3-ubyte{suffix}"]
        if zipped:
            import gzip
            lab, img = gzip.decompress(lab), gzip.decompress(img)
        want += [(f"{ROOT}/{drop}/{name}",) + r for r in decode_pair(lab, img)]
    assert got == sorted(want)
    assert any(r[2] == 200 for r in got)


def test_first_n_keeps_file_order(view):
    got = sorted((r["shard"][len(ROOT) + 1:], r["image_id"]) for r in view.records(max_records=2).collect())
    assert got == [("drop-0/train", 0), ("drop-0/train", 1), ("drop-1/t10k", 0), ("drop-1/t10k", 1)]
    assert view.records(max_records=0).count() == 0


def test_label_and_image_scans_agree_with_zip(view):
    zipped = {(r["shard"], r["image_id"]): (r["label"], r["pixels"]) for r in view.records().collect()}
    labels = {(r["shard"], r["image_id"]): r["label"] for r in view.records(images=False).collect()}
    images = {(r["shard"], r["image_id"]): r["pixels"] for r in view.records(labels=False).collect()}
    assert labels == {k: v[0] for k, v in zipped.items()}
    assert images == {k: v[1] for k, v in zipped.items()}


def test_chunks_split_large_files(spark, monkeypatch):
    monkeypatch.setattr(idx, "CHUNK_BYTES", 3 * 16)
    imgs = _imgs(10, 4, 4)
    f = {f"{ROOT}/c/train-labels-idx1-ubyte": labels_file(list(range(10))),
         f"{ROOT}/c/train-images-idx3-ubyte": images_file(imgs, 4, 4)}
    got = sorted((r["image_id"], r["label"], r["pixels"]) for r in idx.IdxListing(listing(spark, f)).records().collect())
    assert got == [(k, k, [int(x) for x in imgs[k]]) for k in range(10)]


def _table(spark, tmp_path, files):
    listing(spark, files).write.parquet(f"{tmp_path}/idx_files.parquet")
    return str(tmp_path)


def test_split_gives_the_valid_pairs_and_reports_the_others(spark, files, tmp_path, caplog):
    folder = _table(spark, tmp_path, files)
    with caplog.at_level("WARNING", "pixelframe"):
        rows = idx_jobs.dataset_split_scan(spark, folder, ROOT + "/").collect()
    assert {(r["shard"], r["split"]) for r in rows} == {(f"{ROOT}/drop-0/train", "train")} and len(rows) == 5
    reported = {r.args for r in caplog.records}
    assert reported == {(f"{ROOT}/{k}", v) for k, v in EXPECTED_STATUS.items() if v != "ok" and k.endswith("train")}
    with pytest.raises(InvalidPairError, match="drop-10/t10k is invalid: short_header"):
        idx_jobs.dataset_split_scan(spark, folder, ROOT + "/", "t10k", strict=True)
    with pytest.raises(InvalidPairError, match="drop-4/train is invalid: bad_length"):
        idx_jobs.dataset_split_scan(spark, folder, ROOT + "/drop-4/")
    nothing = idx_jobs.dataset_split_scan(spark, folder, "/elsewhere/", strict=True)
    assert nothing.collect() == [] and "split" in nothing.columns


def test_gzip_files_are_inflated_in_parts(monkeypatch):
    """Records are cut while a file is inflated, and a limit spares the rest of it."""
    images = gz(images_file(np.zeros((5_000, 28 * 28), "uint8"), 28, 28))
    whole = idx.at_first_record(io.BytesIO(images), 16)
    next(idx.read_records("s", 0, 5_000, 28, 28, None, whole))
    assert whole.tell() <= 16 + 4096 * 784
    assert idx.measure(io.BytesIO(images)) == (images_file([], 28, 28, count=5_000), 16 + 5_000 * 784, True)
    assert idx.measure(io.BytesIO(images[:-9])) == (None, None, False)
    two = b"".join(gz(part) for part in (labels_file([1, 2, 3])[:5], labels_file([1, 2, 3])[5:]))
    assert idx.measure(io.BytesIO(two)) == (labels_file([1, 2, 3]), 11, True)


def test_packed_records_hold_the_bytes_of_plain_and_gzip_files(spark):
    records = idx.IdxListing(listing(spark, _files())).records
    packed = {(r.shard, r.image_id, r.label, r.height, r.width): list(r.pixels) for r in records(packed=True).collect()}
    plain = {(r.shard, r.image_id, r.label, r.height, r.width): r.pixels for r in records().collect()}
    assert packed == plain and len({shard for shard, *_ in packed}) > 1
