"""pixelframe: distributed ingest, warping, training and evaluation of labelled greyscale images on Spark.

Sub-packages:

* ``sources``    – table access and the IDX binary decoders (headers, audits, records).
* ``functions``  – column expressions: pixel normalisation, ink, affine pixel maps.
* ``operators``  – DataFrame -> DataFrame building blocks (images, warps, metrics, classifier).
* ``streaming``  – Structured Streaming jobs (scoring, metrics, IDX ingest) with checkpoints.
* ``plans``      – end-to-end jobs, one per named query, taking ``(spark, folder)``.
"""

__all__ = ["sources", "functions", "operators", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Arrow batch decoders, pandas functions)
# are shipped by value, so executors need the package's dependencies but not the package itself.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
