"""Order-dependent operators that never put a whole key into one task.

A plain ``Window.partitionBy(symbol).orderBy(ts)`` sorts each symbol's whole
history in one task, so one hot symbol becomes one huge task.  These
operators split each key into *segments* (for example the UTC day of the
bar), do the per-row work inside ``(key, segment)`` windows, and stitch the
segments together through small per-segment summaries.  The result equals a
window over the whole key.

Keys may hold NULL; NULL forms a group of its own, as in ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbar.session import materialize

_SEG = "_segment"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps left's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column,
              values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach to every row the ``values`` of the next row of its key.

    ``order`` must be a total order within a key and ``segment`` must not
    decrease along it.  The last row of a key gets NULLs.

    Plan: the first row of every ``(key, segment)`` is found by an
    aggregate (a small table), handed back to the previous non-empty
    segment of its key as a context row, and one windowed ``lead`` inside
    ``(key, segment)`` then sees across the segment boundary.  One shuffle of
    the data, plus a shuffle of one row per segment.
    """
    keys, order, values = list(keys), list(order), list(values)
    base = df.withColumn(_SEG, segment)
    payload = list(dict.fromkeys(order + values))
    if len(order) == 1:
        # One ordering column: min and min_by keep a hash aggregate.
        o = order[0]
        first_fields = [F.min(o).alias(o), *[F.min_by(v, o).alias(f"_v_{v}") for v in values if v != o]]
        firsts = (base.groupBy(*keys, _SEG).agg(*first_fields)
                  .select(*keys, _SEG, F.struct(o, *[f"_v_{v}" for v in values if v != o]).alias("_first")))
    else:
        firsts = (base.groupBy(*keys, _SEG)
                  .agg(F.min(F.struct(*_cols(order), *[F.col(v).alias(f"_v_{v}") for v in values]))
                       .alias("_first")))
    seg_order = Window.partitionBy(*keys).orderBy(_SEG)
    context = (firsts
               .withColumn("_prev_seg", F.lag(_SEG).over(seg_order))
               .where(F.col("_prev_seg").isNotNull())
               .select(*keys, F.col("_prev_seg").alias(_SEG),
                       *[F.col("_first")[o].alias(o) for o in order],
                       *[F.col("_first")[f"_v_{v}"].alias(v) for v in values if v not in order],
                       F.lit(True).alias("_context")))
    rows = base.withColumn("_context", F.lit(False))
    other = [c for c in rows.columns if c not in set(keys) | {_SEG, "_context"} | set(payload)]
    for c in other:
        context = context.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    both = rows.unionByName(context)
    w = Window.partitionBy(*keys, _SEG).orderBy(*_cols(order))
    out = both
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.lead(v).over(w))
    return out.where(~F.col("_context")).drop("_context", _SEG)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], segment: Column,
                  name: str = "position") -> DataFrame:
    """1-based position of each row within its key, in ``order``.

    ``order`` must be a total order within a key and ``segment`` must not
    decrease along it.  Rows are numbered inside ``(key, segment)``; each
    segment is offset by the row counts of the key's earlier segments,
    which a window over the small per-segment count table gives.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    base = df.withColumn(_SEG, segment)
    local = base.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, _SEG).orderBy(*order_cols)))
    # Counted from the numbered rows, which are already partitioned by
    # (key, segment): the count needs no shuffle of its own.
    counts = local.groupBy(*keys, _SEG).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _SEG, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = null_safe_join(local, offsets, keys + [_SEG], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_offset", "_local", _SEG)


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """1-based position of every row in one total order over the whole table.

    A window without ``partitionBy`` would move every row to one task.
    Instead the table is range-partitioned on the order, each partition is
    sorted and numbered locally, and partition offsets come from the
    per-partition counts (one row per partition).  The numbered table is
    written once to the shared work folder so that both uses see the same
    partitioning.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    numbered = (sorted_rows
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33)))
    numbered = materialize(numbered, "numbered")
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a proven small side.
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_pid", "_local", "_offset")


def lower_median(df: DataFrame, keys: Sequence[str], value: str, segment: Column, name: str = "median") -> DataFrame:
    """One row per key: the exact middle one of its values in ascending order,
    of an even number the lower of the two middle ones.

    Equal values are counted first, and ``segment``, which must not decrease
    along ``value``, cuts a key's values into runs: the runs' counts show which
    one holds the middle, so no task gets all values of a key.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn(_SEG, segment)
    so_far = Window.partitionBy(*keys, _SEG).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = counted.select(*keys, _SEG, value, F.sum("_n").over(so_far).alias("_upto"))
    earlier = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    middle = (values.groupBy(*keys, _SEG).agg(F.max("_upto").alias("_n"))
              .select(*keys, _SEG, "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                      F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"))
              .withColumn("_at", F.expr("(_total + 1) div 2 - _offset")).where("_at between 1 and _n"))
    return (null_safe_join(values, middle.select(*keys, _SEG, "_at"), [*keys, _SEG]).where("_upto >= _at")
            .groupBy(*keys).agg(F.min(value).alias(name)))


def next_after(rows: DataFrame, events: DataFrame, key: str, order: str, segment: Column,
               values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Attach to each of ``rows`` the earliest of ``events`` with the same key
    and a later ``order``: a forward as-of join.

    Adds ``order`` and the ``values`` of that event, all NULL where there is
    none or the row's key or order is NULL.  Events are unique by key and order.
    ``segment``, computed from ``order``, must not decrease along it: rows look
    for their event inside ``(key, segment)``, else take the first event of the
    next segment that has one, from a table with one row per segment.
    """
    event = F.struct(F.col(order).alias(order), *[F.col(v).alias(v) for v in values])
    marked = events.where(F.col(key).isNotNull() & F.col(order).isNotNull()).select(key, order, event.alias("_event"))
    placed = rows.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    both = placed.unionByName(marked, allowMissingColumns=True).withColumn(_SEG, segment)
    # Latest first, and a row before an event of the same time: what a row has behind it is later than it.
    behind = (Window.partitionBy(key, _SEG).orderBy(F.col(order).desc(), F.col("_event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    beyond = Window.partitionBy(key).orderBy(F.col(_SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    segments = (both.groupBy(key, _SEG).agg(F.min("_event").alias("_first"))
                .select(key, _SEG, F.last("_first", ignorenulls=True).over(beyond).alias("_later")))
    found = (both.withColumn("_found", F.last("_event", ignorenulls=True).over(behind)).where(F.col("_event").isNull())
             .join(segments, [key, _SEG]).withColumn("_found", F.coalesce("_found", "_later")))
    out = found.select(*rows.columns, *[F.col("_found")[v].alias(f"{prefix}{v}") for v in (order, *values)])
    return out.unionByName(rows.where(F.col(key).isNull() | F.col(order).isNull()), allowMissingColumns=True)


def linear_recurrence(df: DataFrame, keys: Sequence[str], order: str, segment: Column,
                      terms: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Add a column per entry of ``terms`` (factor, addend) that runs through
    each key's rows in ``order``: value = factor * value before + addend,
    starting from 0.

    No window function can express this, and a loop over a key's rows would be
    one task.  But any run of rows is itself one step of the same kind: the
    rows of each ``(key, segment)`` are run from 0 and shrunk to a factor and
    an addend, these few steps are run per key, and what arrives at a segment is
    added to its rows.  ``segment`` must not decrease along ``order``.
    """
    keys, names = list(keys), list(terms)

    def scan(table: pa.Table, order: str) -> pa.Table:
        """Run y = factor * y + addend down the rows from y = 0, and the product of the factors beside it."""
        table = table.sort_by(order)
        for name in names:
            y, product, ys, products = 0.0, 1.0, [], []
            for factor, addend in zip(table[f"_f_{name}"].to_pylist(), table[f"_a_{name}"].to_pylist()):
                y = factor * y + addend
                product *= factor
                ys.append(y)
                products.append(product)
            table = table.append_column(f"_y_{name}", pa.array(ys, pa.float64()))
            table = table.append_column(f"_p_{name}", pa.array(products, pa.float64()))
        return table

    base = df.withColumn(_SEG, segment)
    for name, (factor, addend) in terms.items():
        base = base.withColumn(f"_f_{name}", factor.cast("double")).withColumn(f"_a_{name}", addend.cast("double"))

    def with_runs(rows: DataFrame, at: str, groups: list[str]) -> DataFrame:
        added = [T.StructField(f"{kind}{name}", T.DoubleType()) for name in names for kind in ("_y_", "_p_")]
        return rows.groupBy(*groups).applyInArrow(lambda table: scan(table, at), T.StructType([*rows.schema, *added]))

    # Read twice: for the segments' steps and for the rows.
    rows = materialize(with_runs(base, order, [*keys, _SEG]), "recurrence")
    steps = rows.groupBy(*keys, _SEG).agg(*[F.max_by(f"{old}{n}", order).alias(f"{new}{n}")
                                           for n in names for old, new in (("_p_", "_f_"), ("_y_", "_a_"))])
    before = Window.partitionBy(*keys).orderBy(_SEG)
    arriving = with_runs(steps, _SEG, keys).select(
        *keys, _SEG, *[F.coalesce(F.lag(f"_y_{n}").over(before), F.lit(0.0)).alias(f"_in_{n}") for n in names])
    return null_safe_join(rows, arriving, [*keys, _SEG]).select(
        *df.columns, *[(F.col(f"_y_{n}") + F.col(f"_p_{n}") * F.col(f"_in_{n}")).alias(n) for n in names])
