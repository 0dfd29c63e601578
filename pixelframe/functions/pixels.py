"""Column expressions over pixel arrays.

Pixels are ``array<int>`` of unsigned byte values, row-major: position ``i`` is column ``i % width``
and row ``i div width``. Everything here is a built-in higher-order function, so it runs in the JVM
inside the projection that uses it, with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pixels are unsigned bytes; dividing by this fixed constant maps them onto [0, 1].
PIXEL_MAX = 255.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(pixels: str | Column = "pixels") -> Column:
    """Each pixel divided by 255 as a double, same order and length (0 -> 0.0, 51 -> 0.2, 255 -> 1.0)."""
    return F.transform(_col(pixels), lambda p: p.cast("double") / F.lit(PIXEL_MAX))


def ink(pixels: str | Column = "pixels") -> Column:
    """Total ink of an image: the sum of its pixels divided by 255."""
    total = F.aggregate(_col(pixels), F.lit(0).cast("long"), lambda acc, p: acc + p.cast("long"))
    return total.cast("double") / F.lit(PIXEL_MAX)


def has_shape(pixels: str | Column = "pixels", height: str | Column = "height",
              width: str | Column = "width") -> Column:
    """True when the array holds exactly ``height * width`` pixels (null when pixels are null)."""
    return F.size(_col(pixels)) == _col(height) * _col(width)


def out_of_range(pixels: str | Column = "pixels") -> Column:
    """True when some pixel lies outside 0..255."""
    return F.exists(_col(pixels), lambda p: (p < 0) | (p > 255))
