"""Writing and reading the published Parquet tables.

A table counts as present only when Spark's job commit wrote its ``_SUCCESS``
marker: a run that stopped midway leaves a folder without the marker, which
readers treat as missing, so a partial table is never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the table's file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed table (with its success marker) exists at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` completely (drop and recreate)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a published table, with its declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a frame reading it back.

    Cuts the lineage at a table in shared storage, so later stages neither
    recompute the plan nor depend on executors that may be lost.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove the table at ``path``, written in this run, when Spark ends."""
    hpath, fs = _hadoop_path(spark, path)
    fs.deleteOnExit(hpath)


def content_digest(*columns: str) -> Column:
    """Aggregate that changes with any value in ``columns``, whatever the order of rows."""
    total = F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0))
    return F.concat_ws("_", F.count(F.lit(1)).cast("string"), total.cast("string"))


def content_of(df: DataFrame, *columns: str) -> str:
    """Digest of the values in ``columns`` (default: all) of a table."""
    return df.agg(content_digest(*(columns or df.columns))).first()[0]


def table_stamp(spark: SparkSession, path: str) -> str:
    """Size, number of files and time of the last change of a table; no data is read."""
    hpath, fs = _hadoop_path(spark, path)
    content = fs.getContentSummary(hpath)
    return f"{fs.getFileStatus(hpath).getModificationTime()}_{content.getLength()}_{content.getFileCount()}"


def add_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


# --- sets of tables that change together -------------------------------------
# A set lives in one of two slots under its root. A run fills the slot that
# readers do not use, then adds a small numbered marker that names it; readers
# follow the highest number. The only good copy is never overwritten, and a run
# that stops midway leaves readers on the earlier set.

SLOTS = ("a", "b")
_MARKERS = "_published"


def _last_marker(spark: SparkSession, root: str) -> tuple[int, str | None]:
    hpath, fs = _hadoop_path(spark, f"{root}/{_MARKERS}")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    if not names:
        return 0, None
    number, slot = max(names).split("-")
    return int(number), slot


def current_slot(spark: SparkSession, root: str) -> str | None:
    """Folder of the set that readers use, None before the first one is complete."""
    _, slot = _last_marker(spark, root)
    return None if slot is None else f"{root}/{slot}"


def free_slot(spark: SparkSession, root: str) -> str:
    """Folder that the next set is written to."""
    _, slot = _last_marker(spark, root)
    return f"{root}/{SLOTS[1] if slot == SLOTS[0] else SLOTS[0]}"


def switch_to_slot(spark: SparkSession, root: str, folder: str) -> None:
    """Make the complete set in ``folder`` the one that readers use."""
    number, _ = _last_marker(spark, root)
    add_marker(spark, f"{root}/{_MARKERS}/{number + 1:010d}-{folder.rsplit('/', 1)[1]}")
