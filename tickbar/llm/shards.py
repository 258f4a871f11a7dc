"""Sharding: spread documents over shards of nearly equal size.

Equal texts form a group that stays whole.  The groups are put in order,
largest first, and the order is cut into contiguous shards: a binary search
finds the smallest capacity for which a greedy fill needs no more shards than
there are.  A group too large for an even share gets a shard of its own, and
the rest is balanced over the other shards.

The search only needs to know how many groups there are of each size.  That
table has at most the square root of twice the total bytes rows, since so
many different sizes already add up to the total, so the driver can hold it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbar.session import WorkTables, materialize

NUMBERING_BUCKETS = 256


def _fill(ends: np.ndarray, sizes: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard that starts at a group boundary ends, in bytes of the order."""
    k = int(np.searchsorted(ends, start + capacity, side="right"))
    if k == len(ends):
        return int(ends[-1])
    before = int(ends[k - 1]) if k else 0
    return before + (start + capacity - before) // int(sizes[k]) * int(sizes[k])


def shard_cuts(sizes: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple[int, int]]:
    """``counts`` groups of each of the ``sizes`` (falling) to the first group
    of every shard but the first, as (size, number among groups of that size).
    Shards that stay empty have no entry."""
    ends = np.cumsum(sizes * counts)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        total = int(ends[-1]) - start
        low, high = -(-total // left), total
        while low < high:
            middle, at = (low + high) // 2, start
            for _ in range(left):
                at = _fill(ends, sizes, at, middle)
            low, high = (low, middle) if at == ends[-1] else (middle + 1, high)
        start = _fill(ends, sizes, start, low)
        if start == ends[-1]:
            break
        k = int(np.searchsorted(ends, start, side="right"))
        cuts.append((int(sizes[k]), (start - (int(ends[k - 1]) if k else 0)) // int(sizes[k])))
    return cuts


def numbered(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.  ``key`` tells rows
    apart.  A group is numbered in buckets, so a large one isn't one task."""
    bucket = F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS))
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(group, "_bucket").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("count")
    offsets = counts.select(group, "_bucket", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)) - 1
    return (rows.withColumn("_within", within).join(offsets, [group, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_bucket", "_within", "_before"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` (doc_id, text) to one row each: doc_id, size, text_crc32, shard
    and slot, its gapless position in the shard.

    A document's size is its UTF-8 bytes plus one.  Null texts count as empty
    and group with empty ones.  Rows whose id is null or repeats are kept, each
    with a slot of its own.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    with WorkTables(spark, "shards") as tables:
        rows = tables.write(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("same")))
        groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
        groups = tables.write(numbered(groups, "bytes", "same", "number"))
        sizes = groups.groupBy("bytes").count().toPandas().sort_values("bytes", ascending=False)
        cuts = shard_cuts(sizes["bytes"].to_numpy(np.int64), sizes["count"].to_numpy(np.int64), shards) if len(sizes) else []

        def after(cut: tuple[int, int]) -> Column:
            size, number = cut
            return ((F.col("bytes") < size) | ((F.col("bytes") == size) & (F.col("number") >= number))).cast("int")

        shard = sum(map(after, cuts), F.lit(0))
        placed = tables.write(rows.join(groups.select("same", shard.alias("shard")), "same").drop("same"))
        return materialize(numbered(placed, "shard", "doc_id", "slot"), "shards")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
