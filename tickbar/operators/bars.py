"""Vendor bar history: newest download per bar, completeness, latest bar,
lookback scans, roll-ups and a cleanliness report."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import floor_time, utc_date
from tickbar.schemas import FEATURES, PRICE_COLUMNS


def is_complete(prefix: str = "") -> Column:
    """True when every price is present and a number and volume is present.
    Infinite prices and zero volume count as complete."""
    cond = F.col(f"{prefix}volume").isNotNull()
    for p in PRICE_COLUMNS:
        c = F.col(f"{prefix}{p}")
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def normalize_bars(history: DataFrame, *within: str) -> DataFrame:
    """One bar per (symbol, bar_ts): the row of the latest download; with
    ``within``, the latest for each value of those columns.

    Rows that share symbol, bar_ts and fetched_at are copies, so taking each
    field by the greatest fetched_at reads one and the same row (NULL and
    NaN included).  ``max_by`` with a timestamp ordering is a hash
    aggregate, computed partially in each task before the shuffle.
    """
    fields = [F.max_by(f, "fetched_at").alias(f) for f in FEATURES]
    return (history.groupBy("symbol", "bar_ts", *within).agg(*fields)
            .select("symbol", F.col("bar_ts").alias("ts"), *within, *FEATURES))


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Keep bars with every price a number and a volume."""
    return bars.where(is_complete())


def complete_bars(history: DataFrame) -> DataFrame:
    """Newest download of every bar, incomplete bars left out."""
    return drop_incomplete(normalize_bars(history))


def by_priority(sources: dict[str, DataFrame], tie: str = "_version") -> DataFrame:
    """One bar per symbol and ts, whole, from the first of the named sources
    that has it, with ``source``.

    A source may hold several versions of a bar; the one with the greatest
    ``tie`` column, an array of numbers, counts.  One aggregate picks source and version, partly
    before the shuffle, so a bar crosses the network at most once per task.
    """
    ranked = None
    for rank, (name, bars) in enumerate(sources.items()):
        version = F.col(tie) if tie in bars.columns else F.lit(None)
        rows = bars.select("symbol", "ts", F.struct(F.lit(-rank).alias("rank"), version.cast("array<long>").alias("version"),
                                                    *FEATURES, F.lit(name).alias("source")).alias("bar"))
        ranked = rows if ranked is None else ranked.union(rows)
    best = ranked.groupBy("symbol", "ts").agg(F.max("bar").alias("bar"))
    return best.select("symbol", "ts", *[f"bar.{f}" for f in FEATURES], "bar.source")


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's bar with the greatest ts ((symbol, ts) is unique, so
    every field taken by the greatest ts comes from that one bar)."""
    fields = [F.max_by(f, "ts").alias(f) for f in FEATURES]
    return bars.groupBy("symbol").agg(F.max("ts").alias("ts"), *fields).select("symbol", "ts", *FEATURES)


def scan_bars(history: DataFrame, symbols: Iterable[str] | None = None, days: int = 6) -> DataFrame:
    """Rows of the chosen symbols on each symbol's ``days`` latest UTC dates.

    The symbol filter is pushed to the scan.  Dates are ranked on the small
    (symbol, date) table and joined back, so no task sees a whole symbol; the
    earliest chosen date bounds what the second scan reads.
    """
    rows = history
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    rows = rows.withColumn("_date", utc_date("bar_ts"))
    dates = rows.select("symbol", "_date").distinct()
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("_date").desc()))
    chosen = dates.withColumn("_rank", rank).where(F.col("_rank") <= days).drop("_rank")
    first = chosen.agg(F.min(F.unix_date("_date"))).first()[0]
    if first is not None:
        rows = rows.where(F.col("bar_ts") >= F.timestamp_micros(F.lit(first * 86_400_000_000)))
    return rows.join(chosen, ["symbol", "_date"], "left_semi").drop("_date")


SESSION_MINUTES = (13 * 60 + 30, 20 * 60 - 1)   # first and last minute of the UTC day


def bar_gaps(history: DataFrame) -> DataFrame:
    """Per symbol and UTC day of the table: how many session minutes have a
    complete bar, come before the symbol's first one, or are missing, and which.

    The distinct days, a few hundred a year, are read to the driver.
    """
    complete = complete_bars(history).select("symbol", "ts")
    days = sorted(r[0] for r in history.select(utc_date("bar_ts")).distinct().collect())
    grid = history.select("symbol").distinct().withColumn(
        "day", F.explode(F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")))
    minute = F.expr("unix_micros(ts) div 60000000 - unix_date(day) * 1440")
    on_minute = F.unix_micros("ts") % 60_000_000 == 0
    held = (complete.withColumn("day", utc_date("ts")).where(on_minute).withColumn("minute", minute)
            .where(F.col("minute").between(*SESSION_MINUTES))
            .groupBy("symbol", "day").agg(F.collect_set("minute").alias("held")))
    first = complete.groupBy("symbol").agg(F.min(F.unix_micros("ts")).alias("first"))
    none = F.array().cast("array<bigint>")
    at = F.transform(F.array_except(F.sequence(*[F.lit(m).cast("long") for m in SESSION_MINUTES]), F.coalesce("held", none)),
                     lambda m: (F.unix_date("day") * 1440 + m) * 60_000_000)
    rows = (grid.join(held, ["symbol", "day"], "left").join(first, "symbol", "left")
            .withColumn("absent", F.array_sort(at))
            .withColumn("missing_minutes", F.filter("absent", lambda t: F.coalesce(t >= F.col("first"), F.lit(False)))))
    return rows.select("symbol", "day", F.size(F.coalesce("held", none)).cast("long").alias("bars"),
                       (F.size("absent") - F.size("missing_minutes")).cast("long").alias("before_first"),
                       F.size("missing_minutes").cast("long").alias("missing"),
                       F.transform("missing_minutes", F.timestamp_micros).alias("missing_minutes"))


def rollup_bars(bars: DataFrame, seconds: int, ts: str = "ts", bucket: str = "bucket_ts") -> DataFrame:
    """Coarser OHLCV bars: buckets of ``seconds`` aligned to the UTC epoch.

    open/close are the first/last bar by time, high/low the extremes, volume
    the sum and ``bars`` the number of input bars.  All aggregates are
    algebraic, so they combine map-side before the shuffle.
    """
    return (bars.withColumn(bucket, floor_time(ts, seconds))
            .groupBy("symbol", bucket)
            .agg(F.min_by("open", ts).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", ts).alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def history_report(history: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct bars, repeated rows, revised bars,
    incomplete bars (newest download incomplete) and the time span.

    Three aggregations, each over a smaller table than the last: distinct
    rows with their multiplicity, then bars, then symbols.
    """
    all_cols = ["symbol", "bar_ts", "fetched_at", *FEATURES]
    distinct_rows = history.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_bar = (distinct_rows
               .withColumn("_complete", is_complete())
               .groupBy("symbol", "bar_ts")
               .agg(F.sum("_copies").alias("_rows"),
                    F.count(F.lit(1)).alias("_distinct_rows"),
                    F.max_by("_complete", "fetched_at").alias("_newest_complete")))
    return (per_bar.groupBy("symbol")
            .agg(F.sum("_rows").alias("rows"),
                 F.count(F.lit(1)).alias("bars"),
                 F.sum(F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"),
                 # Rows sharing a fetch time are copies: distinct rows are downloads.
                 F.sum(F.when(F.col("_distinct_rows") > 1, 1).otherwise(0)).cast("long").alias("revised_bars"),
                 F.sum(F.when(~F.col("_newest_complete"), 1).otherwise(0)).cast("long").alias("incomplete_bars"),
                 F.min("bar_ts").alias("first_ts"),
                 F.max("bar_ts").alias("last_ts")))
