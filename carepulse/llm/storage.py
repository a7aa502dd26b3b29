"""Intermediate tables in the folder that all executors share.

A plan that is used more than once, or iterated, is cut at a written Parquet
table, so a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``; a new local folder only where a
    local session has none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="carepulse-llm-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _remove(path, file_system) -> None:
    """Delete one written table; the JVM may be gone when the interpreter ends."""
    try:
        file_system.delete(path, True)
    except Exception as error:  # the process is ending; report and go on
        print(f"could not remove intermediate table {path}: {error}")


# Paths written in this process, with their file systems, that are still there.
_written: list = []


def _remove_all() -> None:
    while _written:
        _remove(*_written.pop())


atexit.register(_remove_all)


def new_location(spark: SparkSession) -> str:
    """A path in the shared folder for one new table or set of files.

    What is written there is removed when the interpreter ends, since lazy
    results may read it until then.
    """
    location = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    _written.append((path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())))
    return location


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return a frame that reads it."""
    location = new_location(df.sparkSession)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def stored_result(build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build()``, without the tables that were written on the way to it."""
    before = len(_written)
    result = stored(build())
    for _ in range(len(_written) - before - 1):
        _remove(*_written.pop(before))
    return result


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the corpus."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
