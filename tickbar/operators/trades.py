"""Trade prints: de-duplication, OHLCV bars, large prints and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import MICROS_PER_SECOND, floor_time, utc_date
from tickbar.operators.ordering import lower_median, null_safe_join
from tickbar.session import materialize

TRADE_COLUMNS = ["trade_id", "symbol", "ts", "seq", "price", "size", "venue", "cond", "received_at"]


def dedupe_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trade_id.

    Re-captured copies are equal in every column, so a distinct over the
    needed columns is a plain hash aggregate, partitioned on the whole row:
    a hot symbol spreads over every task.
    """
    return trades.select(*(columns or TRADE_COLUMNS)).distinct()


def trades_to_bars(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """OHLCV bars per symbol over UTC buckets of ``seconds``.

    Copies count once; trades with NULL price or size are left out.  open and
    close are the first and last price by (ts, seq).

    Plan: one shuffle by (symbol, bucket, ts) spreads even a hot symbol over
    every task and already satisfies the next two groupings, so copies are
    dropped (by trade_id) and each timestamp's first and last price by seq
    are found without moving rows again; a shuffle of those per-timestamp
    rows then combines each bucket, taking open and close by ts.  Every
    aggregate is a hash aggregate (a struct ordering would force sorting).
    """
    partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clean = (trades.where(F.col("price").isNotNull() & F.col("size").isNotNull())
             .select("trade_id", "symbol", "ts", "seq", "price", "size")
             .withColumn("bar_ts", floor_time("ts", seconds))
             .repartition(partitions, "symbol", "bar_ts", "ts"))
    # Copies are equal in every column: any one stands for the trade.
    trade = (clean.groupBy("symbol", "bar_ts", "ts", "trade_id")
             .agg(F.first("seq").alias("seq"), F.first("price").alias("price"), F.first("size").alias("size")))
    per_ts = (trade.groupBy("symbol", "bar_ts", "ts")
              .agg(F.min_by("price", "seq").alias("_first"), F.max_by("price", "seq").alias("_last"),
                   F.max("price").alias("_high"), F.min("price").alias("_low"),
                   F.sum("size").alias("_volume"), F.count(F.lit(1)).alias("_trades")))
    return (per_ts.groupBy("symbol", "bar_ts")
            .agg(F.min_by("_first", "ts").alias("open"),
                 F.max("_high").alias("high"),
                 F.min("_low").alias("low"),
                 F.max_by("_last", "ts").alias("close"),
                 F.sum("_volume").alias("volume"),
                 F.sum("_trades").alias("trades")))


def block_trades(trades: DataFrame, min_size: int = 10_000) -> DataFrame:
    """Distinct trades with size >= ``min_size``; the filter reaches the scan."""
    cols = ["trade_id", "symbol", "ts", "price", "size", "venue"]
    return trades.where(F.col("size") >= F.lit(min_size)).select(*cols).distinct()


def suspect_trades(trades: DataFrame, factor: float = 5) -> DataFrame:
    """Distinct trades more than ``factor`` times above or below the median
    price of their symbol and UTC day, as a misplaced decimal point makes them.

    Only the median needs every trade to be counted once; copies among the few
    suspects are dropped after the comparison.
    """
    priced = trades.where(F.col("price").isNotNull() & ~F.isnan("price")).withColumn("day", utc_date("ts"))
    # Steps of one percent; prices that aren't above 0 come first.
    step = F.coalesce(F.floor(F.ln("price") * 100), F.lit(-1_000_000))
    medians = lower_median(priced.select("trade_id", "symbol", "day", "price").distinct(), ["symbol", "day"], "price", step,
                           "median_price")
    far = (F.col("price") > F.col("median_price") * factor) | (F.col("price") < F.col("median_price") / factor)
    return (null_safe_join(priced, medians, ["symbol", "day"]).where(far)
            .select("trade_id", "symbol", "ts", "price", "size", "venue", "median_price").distinct())


def late_trade_report(trades: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per symbol and UTC day of ts: trades, late ones (capture delay above
    ``late_seconds``), the largest delay in whole seconds and the late share."""
    distinct = dedupe_trades(trades, ["trade_id", "symbol", "ts", "received_at"])
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (distinct.withColumn("_delay_us", delay_us)
            .withColumn("day", utc_date("ts"))
            .groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count(F.when(F.col("_delay_us") > F.lit(late_seconds * MICROS_PER_SECOND), 1)).alias("late"),
                 F.max("_delay_us").alias("_max_delay_us"))
            .withColumn("max_delay_seconds", F.floor(F.col("_max_delay_us") / F.lit(MICROS_PER_SECOND)).cast("long"))
            .withColumn("late_share", F.col("late") / F.col("trades"))
            .select("symbol", "day", "trades", "late", "max_delay_seconds", "late_share"))


def latest_received(trades: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recently received distinct trades, newest first, with a
    1-based position.

    A full distinct just to show 20 rows would shuffle the whole table.
    Copies share received_at and trade_id, so they sit next to each other
    in this order: the top ``k * m`` raw rows (a bounded top-k per task)
    hold at least ``k`` distinct trades for a small ``m``, which is doubled
    until they do.  Only those candidate rows are de-duplicated.
    """
    order = [F.col("received_at").desc(), F.col("trade_id").desc()]
    cols = ["trade_id", "symbol", "ts", "price", "size", "received_at"]
    total = None
    m = 2
    while True:
        # One scan of the table per attempt; the checks read the written rows.
        candidates = materialize(trades.select(*cols).orderBy(*order).limit(k * m), "latest_trades")
        keys = candidates.select("trade_id").distinct().count()
        if keys >= k:
            break
        if total is None:
            total = trades.count()
        if k * m >= total:
            break
        m *= 2
    top = candidates.distinct().orderBy(*order).limit(k)
    # k rows at most: one ordered task numbers them.
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("position", pos).select("position", *cols)
