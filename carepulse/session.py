"""Spark session settings the jobs are designed for, and the shared output root."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.store import materialize, remove_at_exit

# Settings the plans rely on: adaptive execution (partition coalescing, skew
# splitting of the hot walk-in account, runtime broadcast of small sides),
# UTC session time, ANSI arithmetic left on (every ratio uses try_divide).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_ROOT_CONF = "carepulse.output.dir"


def build_session(master: str | None = None, app_name: str = "carepulse", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for published tables, checkpoints and reports.

    ``carepulse.output.dir`` when set, else a ``carepulse`` folder inside the
    cluster's ``spark.checkpoint.dir``, else inside the session's table
    warehouse (``spark.sql.warehouse.dir``). A job never picks a temporary
    folder of its own.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        folder = spark.conf.get(key, None)
        if folder:
            return folder.rstrip("/") + "/carepulse"
    raise RuntimeError(f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder shared by the cluster")


def job_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` run on the inputs at ``source`` (stable across runs)."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage at a Parquet table below :func:`output_root`.

    Parquet takes a fraction of the room of a checkpoint, and later steps read only
    the columns they need. The table is removed when Spark ends.
    """
    path = f"{output_root(df.sparkSession)}/checkpoints/{uuid.uuid4().hex}"
    found = materialize(df, path)
    remove_at_exit(df.sparkSession, path)
    return found
