"""Session helpers: the settings the library relies on and a shared work folder."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library is written against.  UTC is pinned so
# that anything Spark renders (show, CSV) agrees with the UTC arithmetic the
# operators use; AQE re-plans joins and partition counts from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (dedupe keys, open bars, latest rows per symbol) lives in
    # RocksDB, off the JVM heap, with incremental changelog checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tickbar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach and which outlives one application, so a
    restarted stream finds its checkpoint there.  A local session without
    that setting gets a fresh folder; a cluster without it is refused, since
    each executor would write to a disk of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tickbar-work-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's tables inside the shared work folder."""
    return f"{work_dir(spark)}/{name}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library made earlier in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


class WorkTables:
    """Tables written to cut the lineage of one computation, removed when its
    ``with`` block ends.

    ``write`` stores a DataFrame once and reads it back: later uses read the
    files instead of recomputing the plan, and a lost executor costs a
    re-read.  What leaves the block must not depend on these tables; write it
    with ``materialize``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{work_dir(spark)}/_tables/{name}-{uuid.uuid4().hex}"
        self.count = 0

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        remove_own_folder(self.spark, self.path)

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        # The plan is not run again, so its shuffle files can go at once: the
        # disk in use then never exceeds one step's shuffles.
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once to a new folder in the shared work folder and read it
    back.  The folder backs the returned DataFrame, so it is removed only
    when the Python process ends.
    (``DataFrame.checkpoint`` would compute an uncached plan twice.)"""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/_materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove_at_exit, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    """The session may have been stopped or its JVM may be gone by then."""
    try:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop
        hpath = hadoop.fs.Path(path)
        hpath.getFileSystem(hadoop.conf.Configuration()).delete(hpath, True)
    except (Py4JError, OSError, AttributeError):
        pass
