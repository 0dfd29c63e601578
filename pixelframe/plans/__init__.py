"""End-to-end jobs, each a function of ``(spark, folder)`` over the Parquet tables in ``folder``.

Reference SQL for a job, where SQL can state its result, sits beside it as ``<name>.sql`` and is
loaded with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, read from ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
