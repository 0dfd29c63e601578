"""A numbered list of small JSON records in a shared folder that several jobs may extend at once.

Every record is a file of its own, named for its number. It is first written in full under another name and then put in
place in one step that fails if the number is taken, in which case the next number is tried. Records therefore never
change, two jobs never share a number, and a job that stops half-way adds nothing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def add_record(spark: SparkSession, folder: str, record: Callable[[int], dict]) -> int:
    """Add ``record(number)`` under the number after the highest so far, from 1, and return that number."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    names = [status.getPath().getName() for status in store.listStatus(path)]
    number = max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0) + 1
    while True:
        draft = hadoop.Path(path, f".{uuid.uuid4().hex}")
        out = store.create(draft)
        out.write(bytearray(json.dumps(record(number)).encode()))
        out.close()
        try:
            if _put_in_place(store, draft, hadoop.Path(path, f"{number}.json")):
                return number
        finally:
            store.delete(draft, False)
        number += 1


def _put_in_place(store, draft, target) -> bool:
    """Give the file ``draft`` the name ``target`` unless there is such a file."""
    if store.getUri().getScheme() != "file":
        return not store.exists(target) and store.rename(draft, target)
    try:  # renaming would replace a local file
        os.link(draft.toUri().getPath(), target.toUri().getPath())
    except FileExistsError:
        return False
    return True


def read_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All records in ``folder``, with the columns of ``schema``."""
    return spark.read.schema(schema).json(folder)
