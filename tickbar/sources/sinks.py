"""Table writes: partition overwrite, a versioned table replaced as one
unit, and a merge (upsert) by key for tables without a transactional format.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickbar.operators.ordering import null_safe_join
from tickbar.session import WorkTables, remove_own_folder, work_dir


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite);
    rerunning a job replaces its rows instead of appending them.

    With adaptive execution on, the ``rebalance`` hint groups rows by
    partition value before the write: small partitions become a few files
    instead of one per task, and a large (skewed) partition is split over
    several tasks.  Without it (a stream's micro-batch session) the hint
    would be a plain hash repartition that sends each partition value to one
    task, so it is left out.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        df = df.hint("rebalance", *partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


# More touched partitions than this are looked up with a join instead of a literal filter.
LITERAL_PARTITIONS = 1000


def in_partitions(table: DataFrame, touched: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """The rows of ``table`` in the partitions that ``touched`` lists.  The few
    values go into the plan as literals, so only those folders are read."""
    cols = list(partition_cols)
    values = touched.select(*cols).distinct().limit(LITERAL_PARTITIONS + 1).collect()
    if len(values) > LITERAL_PARTITIONS:
        return null_safe_join(table, touched.select(*cols).distinct(), cols, "left_semi")
    wanted = [F.struct(*[F.lit(v).cast(table.schema[c].dataType).alias(c) for c, v in zip(cols, row)]) for row in values]
    return table.where(F.struct(*cols).isin(wanted) if wanted else F.lit(False))


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str], within: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as the whole table, or as all of its partitions that
    ``within`` lists, and read the table back.

    Spark swaps partitions in after the last task has finished, so a write that
    fails leaves the old rows in place.  Partitions that are gone from the table
    are emptied after that.
    """
    spark, cols = df.sparkSession, list(partition_cols)
    old = read_if_exists(spark, path)
    if old is not None:
        old = {tuple(r) for r in (within if within is not None else old).select(*cols).distinct().collect()}
    overwrite_partitions(df, path, cols)
    table = spark.read.schema(df.schema).parquet(path)
    if old:
        new = {tuple(r) for r in df.select(*cols).distinct().collect()}
        for values in old - new:
            folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(cols, values))
            # A partitioned write of no rows leaves no file.
            (df.drop(*cols).limit(0).withColumn("_none", F.lit(0)).write.mode("overwrite").partitionBy("_none")
             .option("partitionOverwriteMode", "static").parquet(f"{path}/{folder}"))
        table = spark.read.schema(df.schema).parquet(path)
    return table


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root``.

    A version counts once its write has finished, and readers take the newest
    of those, so they never see a half-written table or none at all.
    """
    version = f"{root.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    return version


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished version, or None before the first publish."""
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*/_SUCCESS")
    found = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished) or []
    versions = sorted(str(f.getPath().getParent()) for f in found)
    return spark.read.parquet(versions[-1]) if versions else None


def merge_table(updates: DataFrame, seen: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> DataFrame:
    """Drop the rows whose keys are in ``seen`` from the table at ``path``,
    whatever partition they are in, add ``updates``, and read it back.  Only
    partitions that lose or gain rows are rewritten."""
    spark, keys = updates.sparkSession, list(keys)
    with WorkTables(spark, "merge") as tables:  # a table can't be read and replaced in one job
        updates = tables.write(updates)
        existing = read_if_exists(spark, path)
        if existing is None:
            return replace_table(updates, path, [partition_col])
        seen = tables.write(seen.select(*keys).distinct())
        leaving = null_safe_join(existing.select(*keys, partition_col), seen, keys, "left_semi")
        touched = tables.write(leaving.select(partition_col).union(updates.select(partition_col)).distinct())
        kept = null_safe_join(in_partitions(existing, touched, [partition_col]), seen, keys, "left_anti")
        merged = tables.write(kept.unionByName(updates, allowMissingColumns=True).select(updates.columns))
        return replace_table(merged, path, [partition_col], touched)


def merge_by_key(updates: DataFrame, path: str, keys: Sequence[str], partition_cols: str | Sequence[str],
                 session: SparkSession | None = None) -> None:
    """Upsert ``updates`` into the Parquet table at ``path``.

    Rows of the target whose key appears in ``updates`` are replaced; other
    rows stay.  The key has to decide the partition (``merge_table`` is for
    tables where it doesn't), so only partitions that ``updates`` touches are
    read and rewritten: the merged rows are staged in the shared work folder
    (a table cannot be read and overwritten in one job), and the staged rows
    then overwrite those partitions.  Replaying the same updates
    gives the same table.

    Inside ``foreachBatch`` the batch belongs to the stream's own session,
    where adaptive execution is off; pass the job's ``session`` so that the
    merge itself runs with it (coalesced, rebalanced writes).
    """
    spark = session or updates.sparkSession
    parts = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    staging = f"{work_dir(spark)}/_staging/{uuid.uuid4().hex}"
    updates.write.parquet(f"{staging}/updates")
    staged_updates = spark.read.parquet(f"{staging}/updates")
    touched = staged_updates.select(*parts).distinct()
    if touched.isEmpty():
        remove_own_folder(spark, staging)
        return
    existing = read_if_exists(spark, path)
    if existing is None:
        # Nothing to merge with yet: the updates are the table.
        overwrite_partitions(staged_updates, path, parts)
        remove_own_folder(spark, staging)
        return
    current = in_partitions(existing, touched, parts)
    kept = null_safe_join(current, staged_updates.select(*keys).distinct(), list(keys), "left_anti")
    merged = kept.unionByName(staged_updates, allowMissingColumns=True)
    merged.write.parquet(f"{staging}/merged")
    overwrite_partitions(spark.read.parquet(f"{staging}/merged"), path, parts)
    remove_own_folder(spark, staging)
