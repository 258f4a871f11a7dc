"""Queries over trade prints and the input tables' row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.operators import trades as TR
from tickbar.sources import tables


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade_id."""
    return TR.dedupe_trades(tables.trades(spark, root))


def block_trades(spark: SparkSession, root: str, min_size: int = 10_000) -> DataFrame:
    """Distinct trades of at least ``min_size`` shares."""
    return TR.block_trades(tables.trades(spark, root), min_size)


def suspect_trades(spark: SparkSession, root: str, factor: float = 5) -> DataFrame:
    """Trades whose price is ``factor`` times off the day's median."""
    return TR.suspect_trades(tables.trades(spark, root), factor)


def late_trade_report(spark: SparkSession, root: str, late_seconds: int = 60) -> DataFrame:
    """Per symbol and day: trades captured more than ``late_seconds`` after their time."""
    return TR.late_trade_report(tables.trades(spark, root), late_seconds)


def preview_latest_trades(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most recently received distinct trades."""
    return TR.latest_received(tables.trades(spark, root), k)


def trades_to_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from all trades."""
    return TR.trades_to_bars(tables.trades(spark, root), 60)


def trades_to_hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from all trades."""
    return TR.trades_to_bars(tables.trades(spark, root), 3600)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct records of each market-data table."""
    def counted(name: str, keys: list[str]) -> DataFrame:
        df = tables.read_table(spark, root, name)
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                           F.count(F.lit(1)).alias("distinct_records")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_records")

    parts = [counted("trades", ["trade_id"]), counted("bar_history", ["symbol", "bar_ts"]),
             counted("bar_messages", ["partition", "offset"]), counted("prediction_docs", ["_id"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB) for the queries above; tests compare the two.
DEDUPE_TRADES_SQL = "SELECT DISTINCT * FROM trades"

BLOCK_TRADES_SQL = """
SELECT DISTINCT trade_id, symbol, ts, price, size, venue FROM trades WHERE size >= 10000"""

_TRADE_BARS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, seq, price, size FROM trades
           WHERE price IS NOT NULL AND size IS NOT NULL)
SELECT symbol, to_timestamp((epoch_us(ts) // {micros}) * {seconds}) AS bar_ts,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(size)::BIGINT AS volume, count(*) AS trades
FROM t GROUP BY ALL"""

TRADES_TO_MINUTE_BARS_SQL = _TRADE_BARS_SQL.format(micros=60_000_000, seconds=60)

TRADES_TO_HOURLY_BARS_SQL = _TRADE_BARS_SQL.format(micros=3_600_000_000, seconds=3600)

LATE_TRADE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, received_at FROM trades),
d AS (SELECT *, epoch_us(received_at) - epoch_us(ts) AS delay_us, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM t)
SELECT symbol, day, count(*) AS trades, count(*) FILTER (WHERE delay_us > 60000000) AS late,
       floor(max(delay_us) / 1000000.0)::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE delay_us > 60000000) / count(*) AS late_share
FROM d GROUP BY symbol, day"""

PREVIEW_LATEST_TRADES_SQL = """
WITH t AS (SELECT DISTINCT trade_id, symbol, ts, price, size, received_at FROM trades)
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, trade_id DESC) AS INTEGER) AS position,
       trade_id, symbol, ts, price, size, received_at
FROM t QUALIFY position <= 20"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'trades' AS table_name, count(*) AS rows, count(DISTINCT trade_id) AS distinct_records FROM trades
UNION ALL SELECT 'bar_history', count(*), (SELECT count(*) FROM (SELECT DISTINCT symbol, bar_ts FROM bar_history)) FROM bar_history
UNION ALL SELECT 'bar_messages', count(*), (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM bar_messages)) FROM bar_messages
UNION ALL SELECT 'prediction_docs', count(*), count(DISTINCT _id) FROM prediction_docs"""

SUSPECT_TRADES_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, symbol, ts, price, size, venue, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM trades WHERE price IS NOT NULL AND NOT isnan(price)),
m AS (SELECT symbol, day, quantile_disc(price, 0.5) AS median_price FROM t GROUP BY symbol, day)
SELECT trade_id, symbol, ts, price, size, venue, median_price FROM t JOIN m USING (symbol, day)
WHERE price > 5 * median_price OR price < median_price / 5"""
