"""Tables written as committed versions: one folder per run or micro-batch, the newest one current.

A job that "replaces its table per run" writes a new version and readers
take the newest committed one, so nothing is deleted and a failed write
never leaves a half-written current table. Works on any Hadoop filesystem
(the shared checkpoint store, object stores, HDFS).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of committed version folders under ``root`` (those with a _SUCCESS marker), sorted."""
    fs, p = _filesystem(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(
        n for n in names
        if n.startswith(prefix) and "=" in n
        and fs.exists(jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/" + n + "/_SUCCESS"))
    )


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as a new attempt of ``version``; returns the folder written."""
    folder = root.rstrip("/") + "/" + f"{version}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_latest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The newest committed version under ``root``."""
    done = committed_versions(spark, root, prefix)
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(root.rstrip("/") + "/" + done[-1])


def _stamp(at: dt.datetime | None = None) -> str:
    return (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")


def write_run(df: DataFrame, root: str, run_at: dt.datetime | None = None) -> str:
    """Write a job's result as the table's new current version, named by the run time (UTC)."""
    return write_version(df, root, f"run={_stamp(run_at)}")


def write_text_run(lines: DataFrame, root: str, partition_by: list[str]) -> str:
    """Write text lines as the new current version, one folder per value of ``partition_by``.

    All folders switch together: readers see the whole earlier version until this one is committed.
    """
    folder = f"{root.rstrip('/')}/run={_stamp()}-{uuid.uuid4().hex}"
    lines.write.partitionBy(*partition_by).text(folder)
    return folder


def read_text_run(spark: SparkSession, root: str) -> DataFrame:
    """Lines (``value``) and partition columns of the newest version written by ``write_text_run``."""
    done = committed_versions(spark, root, "run=")
    if not done:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.text(f"{root.rstrip('/')}/{done[-1]}")


def append_new(df: DataFrame, root: str, keys: list[str]) -> str:
    """Append the rows whose keys the table under ``root`` doesn't have yet, so a rerun adds none twice.

    The append is one committed folder; one that was cut short is not part of the table.
    """
    added = df
    if committed_versions(df.sparkSession, root, "add="):
        added = df.join(read_appended(df.sparkSession, root).select(*keys), keys, "left_anti").select(df.columns)
    return write_version(added, root, f"add={_stamp()}")


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a table written by ``append_new``."""
    done = committed_versions(spark, root, "add=")
    if not done:
        raise FileNotFoundError(f"nothing has been added under {root}")
    return spark.read.parquet(*[f"{root.rstrip('/')}/{name}" for name in done])


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest run written by ``write_run``."""
    return read_latest(spark, root, "run=")


BATCH_COLUMN = "_batch"


def write_changes(df: DataFrame, root: str, batch_id: int) -> str | None:
    """Append one micro-batch's changed rows to a change log; returns the folder written.

    A replayed batch id is skipped. Only that batch's own folders are looked up, however long the log is.
    """
    version = f"batch={batch_id:012d}"
    fs, done = _filesystem(df.sparkSession, f"{root.rstrip('/')}/{version}-*/_SUCCESS")
    if fs.globStatus(done):
        return None
    return write_version(df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), root, version)


def _batch_of(name: str) -> int:
    return int(name.split("=", 1)[1].split("-", 1)[0])


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Committed change rows, with the micro-batch id that wrote each in ``_batch``.

    When the log has been compacted, the newest base stands for every batch up
    to its id and only later batches are read.
    """
    bases = committed_versions(spark, root, "base=")
    start = _batch_of(bases[-1]) if bases else -1
    names = ([bases[-1]] if bases else []) + [
        n for n in committed_versions(spark, root, "batch=") if _batch_of(n) > start
    ]
    if not names:
        raise FileNotFoundError(f"no committed change under {root}")
    return spark.read.parquet(*[root.rstrip("/") + "/" + n for n in names])


def compact_changes(spark: SparkSession, root: str, reduce) -> str | None:
    """Fold the change log into a new base version with ``reduce`` (e.g. newest row per key).

    ``reduce`` receives the change rows with their ``_batch`` ids.

    Readers switch to the base once it is committed; older folders stay in
    place and can be removed by the table's owner.
    """
    names = committed_versions(spark, root, "batch=") + committed_versions(spark, root, "base=")
    if not names:
        return None
    last = max(_batch_of(n) for n in names)
    folded = reduce(read_changes(spark, root).where(F.col(BATCH_COLUMN) <= last))
    if BATCH_COLUMN in folded.columns:
        folded = folded.drop(BATCH_COLUMN)
    return write_version(folded.withColumn(BATCH_COLUMN, F.lit(last).cast("bigint")), root, f"base={last:012d}")


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change row per key (update-mode rows carry a key's full current value)."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    best = changes.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_v"))
    return best.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def remove_own(spark: SparkSession, folders: list[str]) -> None:
    """Remove version folders that the caller wrote in this same run."""
    for folder in folders:
        fs, path = _filesystem(spark, folder)
        fs.delete(path, True)
