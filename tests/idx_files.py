"""Builders of made-up IDX file listings for tests, and a plain-Python decoder to check against."""

from __future__ import annotations

import datetime
import gzip
import struct

import numpy as np


def labels_file(labels, count=None, magic=2049) -> bytes:
    count = len(labels) if count is None else count
    return struct.pack(">II", magic, count) + bytes(labels)


def images_file(images, height, width, count=None, magic=2051) -> bytes:
    count = len(images) if count is None else count
    body = b"".join(bytes(np.asarray(i, dtype=np.uint8).reshape(-1)) for i in images)
    return struct.pack(">IIII", magic, count, height, width) + body


def listing(spark, files: dict[str, bytes]):
    """A DataFrame shaped like a landing-folder listing from ``{path: bytes}``."""
    t0 = datetime.datetime(2026, 3, 1)
    rows = [(p, t0 + datetime.timedelta(minutes=i), len(b), bytearray(b)) for i, (p, b) in enumerate(files.items())]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def gz(b: bytes) -> bytes:
    return gzip.compress(b)


def decode_pair(labels: bytes, images: bytes):
    """Records of a valid pair, the slow and obvious way."""
    n = struct.unpack(">I", labels[4:8])[0]
    h, w = struct.unpack(">II", images[8:16])
    out = []
    for k in range(n):
        px = list(images[16 + k * h * w: 16 + (k + 1) * h * w])
        out.append((k, labels[8 + k], h, w, px))
    return out
