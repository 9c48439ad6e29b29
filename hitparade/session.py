"""Spark session settings and the shared work folder.

Jobs that write tables (loads, streaming state, lineage cuts) put their files
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage; only a local session without it uses a folder below
its warehouse, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamps, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast only after measuring).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages are up to ~110 kB each; smaller Arrow batches keep a task's
    # page batch near 100 MB instead of ~1 GB at the default 10,000 rows.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "hitparade", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a folder below the warehouse is used and recorded in
    the session; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "work")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    Used where a plan would otherwise evaluate the same aggregate twice (for
    example an aggregate joined with a ranking of itself). The files live in
    the shared checkpoint folder, so they survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: A task that compares whole rows gets about this many.
ROWS_AT_ONCE = 500_000


def dealt(df, keys, rows: int):
    """``df``, of at most ``rows`` rows, dealt by ``keys`` to at least one partition for each ``ROWS_AT_ONCE``.

    Grouping by the same keys then holds so many rows in a task, however large the table. Without this it
    would hold all rows of a file split first, and a share that grows with the table afterwards.
    """
    parts = -(-rows // ROWS_AT_ONCE)
    enough = parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if enough else df.repartition(parts, *keys)


def written(df, name: str):
    """``df`` written as Parquet to the shared work folder and read again.

    Like a checkpoint this cuts the lineage, so retries after a lost executor read
    the files; unlike one it computes the rows once, compresses them, and gives
    the planner measured sizes.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
