"""Queries over vendor bar history: cleaning, labelling, the next-close
model and the latest-bar forecast."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.functions.text import r2_line
from tickbar.operators import bars as B
from tickbar.operators import forecast as M
from tickbar.sources import tables


def scan_bars(spark: SparkSession, root: str, symbols: Iterable[str] | None = None, days: int = 6,
              fmt: str = "parquet") -> DataFrame:
    """Rows of ``symbols`` (all when None) on their ``days`` latest UTC dates,
    as stored; the history may be Parquet, CSV or JSON."""
    return B.scan_bars(tables.read_table(spark, root, "bar_history", fmt=fmt), symbols, days)


def bar_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    """Session minutes without a complete vendor bar, per symbol and day."""
    return B.bar_gaps(tables.bar_history(spark, root))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per (symbol, minute): the newest download."""
    return B.normalize_bars(tables.bar_history(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Newest downloads whose prices are numbers and whose volume is present."""
    return B.complete_bars(tables.bar_history(spark, root))


def label_next_close(spark: SparkSession, root: str) -> DataFrame:
    """Complete bars with the next complete bar's close as target."""
    return M.label_next_close(drop_incomplete(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled bars marked train or test: the latest fifth per symbol is test."""
    split = M.chronological_split(drop_incomplete(spark, root))
    return split.select("symbol", "ts", "target", "split")


def trained_models(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol models as the training job builds them (not saved)."""
    return M.train_models(drop_incomplete(spark, root))


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Test bars with their true next close and the train-split model's prediction."""
    split = M.labelled_split(drop_incomplete(spark, root))
    test = split.where(F.col("split") == "test")
    fits = M.fit_from_stats(M.sufficient_stats(split.where(F.col("split") == "train"), ["symbol"]), ["symbol"])
    return M.score(test, fits).select("symbol", "ts", "target", "predicted_price")


def fit_pooled_next_close(spark: SparkSession, root: str) -> DataFrame:
    """One model fitted over every symbol's train bars together."""
    return M.pooled_model(M.labelled_split(drop_incomplete(spark, root)))


def holdout_r2(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: test rows, hold-out R² and the line the trainer prints."""
    models = trained_models(spark, root)
    return models.select("symbol", "n_test", "r2", r2_line("r2").alias("line"))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's newest complete bar."""
    return B.latest_bar(drop_incomplete(spark, root))


def latest_close_forecast(spark: SparkSession, root: str, models: DataFrame | None = None) -> DataFrame:
    """Per symbol: its latest complete bar and the next close its model predicts."""
    bars = drop_incomplete(spark, root)
    models = models if models is not None else M.train_models(bars)
    latest = B.latest_bar(bars)
    return M.score(latest, models).select("symbol", "ts", "close", "predicted_price", "volume")


def bars_5min_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute OHLCV bars rolled up from complete minute bars."""
    return B.rollup_bars(drop_incomplete(spark, root), 300)


def bar_history_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how clean the stored vendor history is."""
    return B.history_report(tables.bar_history(spark, root))


def model_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the training job gives a model, without fitting: a symbol has
    one exactly when it has a train row.  n complete bars give n - 1
    labelled bars, of which n - 1 - ceil((n - 1) / 5) are train rows; that
    is at least one exactly when n >= 3."""
    bars = drop_incomplete(spark, root)
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3).select("symbol")




# Expected-result SQL (DuckDB, tables registered as views under their names) that
# states what the queries above return; tests compare the two.  A value is
# "a number" when it is finite or infinite: that excludes NaN without
# isnan(), which DuckDB may fold away from Parquet statistics.
_NEWEST_BARS_SQL = """
newest AS (
  SELECT symbol, bar_ts AS ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_at DESC) AS rn
    FROM bar_history) WHERE rn = 1),
complete AS (
  SELECT * FROM newest
  WHERE open IS NOT NULL AND (isfinite(open) OR isinf(open))
    AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
    AND low IS NOT NULL AND (isfinite(low) OR isinf(low))
    AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
    AND volume IS NOT NULL)"""

NORMALIZE_BARS_SQL = f"WITH {_NEWEST_BARS_SQL} SELECT * FROM newest"

DROP_INCOMPLETE_SQL = f"WITH {_NEWEST_BARS_SQL} SELECT * FROM complete"

LABEL_NEXT_CLOSE_SQL = f"""
WITH {_NEWEST_BARS_SQL},
labelled AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS target FROM complete)
SELECT symbol, ts, open, high, low, close, volume, target FROM labelled WHERE target IS NOT NULL"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_NEWEST_BARS_SQL},
labelled AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS target FROM complete),
numbered AS (
  SELECT symbol, ts, target, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM labelled WHERE target IS NOT NULL)
SELECT symbol, ts, target, CASE WHEN pos > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split
FROM numbered"""

LATEST_BAR_SQL = f"""
WITH {_NEWEST_BARS_SQL}
SELECT symbol, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM complete) WHERE rn = 1"""

BARS_5MIN_FROM_HISTORY_SQL = f"""
WITH {_NEWEST_BARS_SQL}
SELECT symbol, to_timestamp((epoch_us(ts) // 300000000) * 300) AS bucket_ts,
       first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM complete GROUP BY ALL"""

BAR_HISTORY_REVISIONS_SQL = """
WITH distinct_rows AS (
  SELECT symbol, bar_ts, fetched_at, open, high, low, close, volume, count(*) AS copies,
         (open IS NOT NULL AND (isfinite(open) OR isinf(open)) AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
          AND low IS NOT NULL AND (isfinite(low) OR isinf(low)) AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
          AND volume IS NOT NULL) AS complete
  FROM bar_history GROUP BY symbol, bar_ts, fetched_at, open, high, low, close, volume),
per_bar AS (
  SELECT symbol, bar_ts, sum(copies) AS rows_, count(*) AS distinct_rows, count(DISTINCT fetched_at) AS downloads,
         arg_max(complete, fetched_at) AS newest_complete
  FROM distinct_rows GROUP BY symbol, bar_ts)
SELECT symbol, sum(rows_)::BIGINT AS rows, count(*) AS bars, sum(rows_ - distinct_rows)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE downloads > 1) AS revised_bars,
       count(*) FILTER (WHERE NOT newest_complete) AS incomplete_bars,
       min(bar_ts) AS first_ts, max(bar_ts) AS last_ts
FROM per_bar GROUP BY symbol"""

SCAN_BARS_SQL = """
WITH days AS (SELECT DISTINCT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM bar_history),
chosen AS (SELECT symbol, day FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS rn FROM days) WHERE rn <= 6)
SELECT h.symbol, h.bar_ts, h.open, h.high, h.low, h.close, h.volume, h.fetched_at
FROM bar_history h JOIN chosen c ON h.symbol = c.symbol AND CAST(h.bar_ts AT TIME ZONE 'UTC' AS DATE) = c.day"""
