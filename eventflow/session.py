"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job needs: UTC wall clock for hour and date buckets,
# adaptive execution for shuffle sizing and skewed joins, sessions merged before the shuffle.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in spark.checkpoint.dir.

    Jobs that cut lineage or keep streaming state put their files below it. Where it is
    unset, a session on one machine gets a temporary folder; a cluster raises, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root and spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="eventflow-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root


def new_checkpoint_location(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex}")


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read again, so that a loop starts each round from a table of known size."""
    folder = new_checkpoint_location(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when they run in Python workers.

    Executors then need no installed copy of this package for the few
    operators that run Python inside tasks (Arrow batches or keyed state).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
