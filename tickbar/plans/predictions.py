"""Queries over the stored prediction documents: dashboard views, quality
reports and ad-hoc questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.operators import adhoc as AH
from tickbar.operators import predictions as P
from tickbar.operators.indicators import indicators
from tickbar.operators.strategy import replay_strategy
from tickbar.schemas import DEFAULT_FRAME_MINUTES
from tickbar.sources import tables


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document, typed, with its bar time parsed."""
    return P.read_predictions(tables.prediction_docs(spark, root))


def latest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: the newest bar time (the window anchor) and document count."""
    return P.anchors(read_predictions(spark, root))


def trailing_window(spark: SparkSession, root: str, minutes: int | None = DEFAULT_FRAME_MINUTES) -> DataFrame:
    """Documents of the last ``minutes`` before each symbol's newest bar."""
    return P.trailing_window(read_predictions(spark, root), minutes)


def frame_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and dashboard frame: documents, bar times and first time."""
    return P.frame_counts(read_predictions(spark, root))


def candlestick_series(spark: SparkSession, root: str, minutes: int | None = DEFAULT_FRAME_MINUTES) -> DataFrame:
    """Positioned OHLC rows of each symbol's trailing window."""
    return P.candlestick(read_predictions(spark, root), minutes)


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """All documents by bar time (missing last), then _id, with a position."""
    return P.in_time_order(read_predictions(spark, root))


def latest_insight(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: close, prediction and volume of the newest document."""
    return P.latest_per_symbol(read_predictions(spark, root)).select(
        "symbol", "ts", "close", "predicted_price", "volume")


def insight_text(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: the dashboard's insight line."""
    return P.insight_text(P.latest_per_symbol(read_predictions(spark, root)))


def prediction_error_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: MAE, RMSE, bias and R² against the next bar's close."""
    return P.error_by_symbol(P.prediction_errors(read_predictions(spark, root)))


def direction_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: how often the predicted direction was right."""
    return P.direction_hits(P.prediction_errors(read_predictions(spark, root)))


def daily_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: prediction error against the next bar's close."""
    return P.daily_errors(P.prediction_errors(read_predictions(spark, root)))


def approx_error_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: approximate 50/90/99th percentiles of |error|."""
    return P.error_percentiles(P.prediction_errors(read_predictions(spark, root)))


def approx_distinct_bars_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: documents and an approximate count of distinct bars."""
    return P.distinct_bars_per_day(read_predictions(spark, root))


def adhoc_filter(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Predictions more than one percent away from their bar's close."""
    return AH.far_from_close(read_predictions(spark, root), threshold)


def adhoc_derive(spark: SparkSession, root: str) -> DataFrame:
    """Gap, range, direction and UTC date parts per document."""
    return AH.derived(read_predictions(spark, root))


def adhoc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-store counts and close / prediction statistics."""
    return AH.summary(read_predictions(spark, root))


def adhoc_group(spark: SparkSession, root: str, min_documents: int = 10) -> DataFrame:
    """Per-symbol summary with first and last close by time."""
    return AH.per_symbol(read_predictions(spark, root), min_documents)


def adhoc_time_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars per symbol from the stored predictions."""
    return AH.daily_bars(read_predictions(spark, root))


def rollup_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars rolled up by hour, day, week and month."""
    return AH.rollup_by_unit(read_predictions(spark, root))


def adhoc_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Documents and bar times per symbol and UTC hour."""
    return AH.per_symbol_hour(read_predictions(spark, root))


def error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of the relative prediction gap in 0.1 percent buckets."""
    return AH.gap_histogram(read_predictions(spark, root))


def adhoc_top_k(spark: SparkSession, root: str, k: int = 10, skip: int = 0) -> DataFrame:
    """The documents with the largest volume."""
    return AH.top_by_volume(read_predictions(spark, root), k, skip)


def adhoc_window(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol previous close, change, running daily volume and 5-bar mean."""
    return AH.bar_windows(read_predictions(spark, root))


def busiest_days_stages() -> list[AH.Stage]:
    """A caller's multi-step question: on which (symbol, day) did the stored
    predictions miss the next close most, among days with at least 30 bars?"""
    return [
        lambda df: P.prediction_errors(df),
        lambda df: df.where(F.col("err").isNotNull()),
        lambda df: df.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("bars"),
                                                   F.avg(F.abs("err")).alias("mae")),
        lambda df: df.where(F.col("bars") >= 30),
        lambda df: df.orderBy(F.col("mae").desc(), "symbol", "day"),
    ]


def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    """Exponential averages over 12 and 26 bars and the 14-bar relative strength index of the stored bars."""
    return indicators(P.bars_from_predictions(read_predictions(spark, root)))


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's newest close, its change since the day before, and its place by predicted move."""
    return P.market_overview(read_predictions(spark, root))


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Capital from holding each symbol only while a rise was predicted."""
    return replay_strategy(P.bars_from_predictions(read_predictions(spark, root)))


def adhoc_table(spark: SparkSession, root: str, stages: list[AH.Stage] | None = None) -> DataFrame:
    """Run a caller's multi-step query over the predictions; every row comes
    back with outcome 'rows', or one row with outcome 'no rows'."""
    result = AH.run_stages(read_predictions(spark, root), stages or busiest_days_stages())
    return AH.with_outcome(result)


def scalar_answer(spark: SparkSession, root: str, stages: list[AH.Stage] | None = None) -> DataFrame:
    """One value answering a question; by default "which symbol has the most
    timed documents?" (ties by symbol)."""
    default = [
        lambda df: df.where(F.col("ts").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("documents")),
        lambda df: df.orderBy(F.col("documents").desc(), F.col("symbol").asc_nulls_last()),
    ]
    result = AH.run_stages(read_predictions(spark, root), stages or default)
    return AH.scalar_answer(result)


# Expected-result SQL (DuckDB) for the queries above; tests compare the two.  A
# value is "a number" when finite or infinite (NaN excluded without isnan(),
# which DuckDB may fold away from Parquet statistics).
_PREDICTIONS_SQL = r"""
p AS (
  SELECT _id, symbol,
         CASE WHEN regexp_matches(trim(timestamp), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMPTZ) END AS ts,
         open, high, low, close, volume, predicted_price
  FROM prediction_docs),
timed AS (SELECT * FROM p WHERE ts IS NOT NULL),
anchors AS (SELECT symbol, max(ts) AS anchor, count(*) AS documents FROM timed GROUP BY symbol)"""

_BARS_SQL = """
bars AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY _id DESC) AS rn
  FROM p WHERE ts IS NOT NULL AND symbol IS NOT NULL) WHERE rn = 1),
nexts AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close FROM bars),
errs AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, predicted_price - next_close AS err FROM nexts
  WHERE predicted_price IS NOT NULL AND (isfinite(predicted_price) OR isinf(predicted_price))
    AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
    AND next_close IS NOT NULL AND (isfinite(next_close) OR isinf(next_close)))"""

READ_PREDICTIONS_SQL = f"WITH {_PREDICTIONS_SQL} SELECT * FROM p"

LATEST_TIMESTAMP_SQL = f"WITH {_PREDICTIONS_SQL} SELECT * FROM anchors"

TRAILING_WINDOW_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT t._id, t.symbol, t.ts, t.open, t.high, t.low, t.close, t.volume, t.predicted_price
FROM timed t JOIN anchors a ON t.symbol IS NOT DISTINCT FROM a.symbol
WHERE t.ts >= a.anchor - INTERVAL 5 MINUTE"""

FRAME_ROW_COUNTS_SQL = f"""
WITH {_PREDICTIONS_SQL},
frames(frame_minutes) AS (VALUES (1), (3), (5), (10), (15), (30), (60), (120), (240), (360), (720), (1440),
                                 (10080), (43200), (525600), (999999))
SELECT a.symbol, CAST(f.frame_minutes AS INTEGER) AS frame_minutes, count(*) AS documents,
       count(DISTINCT t.ts) AS bars, min(t.ts) AS first_ts
FROM anchors a CROSS JOIN frames f
JOIN timed t ON t.symbol IS NOT DISTINCT FROM a.symbol AND t.ts >= a.anchor - to_minutes(f.frame_minutes)
GROUP BY a.symbol, f.frame_minutes"""

CANDLESTICK_SERIES_SQL = f"""
WITH {_PREDICTIONS_SQL},
w AS (SELECT t.* FROM timed t JOIN anchors a ON t.symbol IS NOT DISTINCT FROM a.symbol
      WHERE t.ts >= a.anchor - INTERVAL 5 MINUTE)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts, _id) AS INTEGER) AS position,
       ts, open, high, low, close FROM w"""

SORT_BY_TIME_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, _id) AS position, _id, symbol, ts, close, predicted_price
FROM p"""

LATEST_INSIGHT_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT symbol, ts, close, predicted_price, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, _id DESC) AS rn FROM timed) WHERE rn = 1"""

INSIGHT_TEXT_SQL = f"""
WITH {_PREDICTIONS_SQL},
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, _id DESC) AS rn FROM timed) WHERE rn = 1)
SELECT symbol,
       'Latest Close: ' || CASE WHEN isfinite(close) OR isinf(close) THEN printf('%.2f', close) ELSE 'nan' END
       || ' | Predicted Price: '
       || CASE WHEN isfinite(predicted_price) OR isinf(predicted_price) THEN CAST(predicted_price AS VARCHAR) ELSE 'nan' END
       || '  ' AS text
FROM latest"""

PREDICTION_ERROR_BY_SYMBOL_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL}
SELECT symbol, count(*) AS n, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias,
       CASE WHEN var_pop(next_close) * count(*) > 0
            THEN 1 - sum(err * err) / (var_pop(next_close) * count(*)) END AS r2
FROM errs GROUP BY symbol"""

DIRECTION_HIT_RATE_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL}
SELECT symbol, count(*) AS n, count(*) FILTER (WHERE sign(predicted_price - close) = sign(next_close - close)) AS hits,
       count(*) FILTER (WHERE sign(predicted_price - close) = sign(next_close - close)) / count(*) AS hit_rate
FROM errs WHERE predicted_price <> close AND next_close <> close GROUP BY symbol"""

DAILY_ERROR_REPORT_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL}
SELECT symbol, day, count(*) AS n, avg(abs(err)) AS mae, max(abs(err)) AS max_abs_err, avg(err) AS bias
FROM errs GROUP BY symbol, day"""

ADHOC_FILTER_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT _id, symbol, ts, close, predicted_price, 100.0 * (predicted_price - close) / close AS gap_pct
FROM p
WHERE predicted_price IS NOT NULL AND (isfinite(predicted_price) OR isinf(predicted_price))
  AND close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND close <> 0
  AND abs(predicted_price - close) > 0.01 * abs(close)"""

ADHOC_DERIVE_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT _id, symbol, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       predicted_price - close AS gap, high - low AS bar_range,
       CASE WHEN NOT (open IS NOT NULL AND (isfinite(open) OR isinf(open))
                      AND close IS NOT NULL AND (isfinite(close) OR isinf(close))) THEN NULL
            WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'flat' END AS direction
FROM timed"""

ADHOC_SUMMARY_SQL = f"""
WITH {_PREDICTIONS_SQL},
n AS (SELECT *, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS c,
             CASE WHEN isfinite(predicted_price) OR isinf(predicted_price) THEN predicted_price END AS pp FROM p)
SELECT count(*) AS documents, count(ts) AS with_time, count(DISTINCT symbol) AS symbols,
       sum(volume)::BIGINT AS total_volume, avg(c) AS avg_close, min(c) AS min_close, max(c) AS max_close,
       stddev_samp(c) AS stddev_close, avg(pp) AS avg_predicted
FROM n"""

ADHOC_GROUP_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT symbol, count(*) AS documents,
       avg(CASE WHEN isfinite(close) OR isinf(close) THEN close END) AS avg_close,
       min(CASE WHEN isfinite(low) OR isinf(low) THEN low END) AS min_low,
       max(CASE WHEN isfinite(high) OR isinf(high) THEN high END) AS max_high,
       first(close ORDER BY ts, _id) AS first_close, last(close ORDER BY ts, _id) AS last_close,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM timed GROUP BY symbol HAVING count(*) >= 10"""

ADHOC_TIME_ROLLUP_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL}
SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       first(open ORDER BY ts) AS open, max(CASE WHEN isfinite(high) OR isinf(high) THEN high END) AS high,
       min(CASE WHEN isfinite(low) OR isinf(low) THEN low END) AS low, last(close ORDER BY ts) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM bars GROUP BY ALL"""

ADHOC_FREQUENCIES_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT symbol, CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS documents, count(DISTINCT ts) AS bars
FROM timed GROUP BY ALL"""

ERROR_HISTOGRAM_SQL = f"""
WITH {_PREDICTIONS_SQL},
b AS (
  SELECT CAST(least(greatest(floor(1000 * ((predicted_price - close) / close)), -11), 10) AS INTEGER) AS bucket
  FROM p
  WHERE predicted_price IS NOT NULL AND (isfinite(predicted_price) OR isinf(predicted_price))
    AND close IS NOT NULL AND (isfinite(close) OR isinf(close)) AND close <> 0)
SELECT bucket, CASE WHEN bucket >= -10 THEN bucket / 1000.0 END AS lower,
       CASE WHEN bucket <= 9 THEN (bucket + 1) / 1000.0 END AS upper, count(*) AS documents
FROM b GROUP BY bucket"""

ADHOC_TOP_K_SQL = f"""
WITH {_PREDICTIONS_SQL}
SELECT CAST(row_number() OVER (ORDER BY volume DESC, _id) AS INTEGER) AS position, _id, symbol, ts, volume, close
FROM p WHERE volume IS NOT NULL QUALIFY position <= 10"""

ADHOC_WINDOW_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL}
SELECT symbol, ts, close, lag(close) OVER w AS prev_close, close - lag(close) OVER w AS change,
       sum(volume) OVER (PARTITION BY symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) ORDER BY ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_volume,
       avg(CASE WHEN isfinite(close) OR isinf(close) THEN close END)
         OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5_close
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""

MARKET_OVERVIEW_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL},
days AS (
  SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_max_null(close, ts) AS close FROM bars GROUP BY ALL),
newest AS (SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1),
joined AS (
  SELECT n.symbol, n.ts, n.close, arg_max_null(d.close, d.day) FILTER (d.day IS NOT NULL) AS prev_close, n.predicted_price
  FROM newest n LEFT JOIN days d ON d.symbol = n.symbol AND d.day < CAST(n.ts AT TIME ZONE 'UTC' AS DATE) GROUP BY ALL),
changes AS (
  SELECT *, CASE WHEN isfinite(close) AND isfinite(prev_close) AND prev_close <> 0 THEN close / prev_close - 1 END AS day_change,
    CASE WHEN isfinite(close) AND isfinite(predicted_price) AND close <> 0 THEN predicted_price / close - 1 END AS predicted_change
  FROM joined)
SELECT row_number() OVER (ORDER BY predicted_change DESC NULLS LAST, symbol)::INT AS position, symbol, ts, close, prev_close,
       day_change, predicted_price, predicted_change FROM changes"""

STRATEGY_BACKTEST_SQL = f"""
WITH {_PREDICTIONS_SQL}, {_BARS_SQL},
priced AS (
  SELECT symbol, ts, close, lag(close) OVER w AS last_close, lag(predicted_price) OVER w AS predicted
  FROM bars WHERE isfinite(close) AND close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
steps AS (SELECT *, coalesce(predicted > last_close AND NOT isnan(predicted), false) AS held FROM priced),
run AS (
  SELECT *, product(CASE WHEN held THEN close / last_close ELSE 1 END) OVER (PARTITION BY symbol ORDER BY ts) AS capital FROM steps),
peaks AS (SELECT *, max(capital) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM run)
SELECT symbol, count(*) AS bars, count(*) FILTER (held) AS held, arg_max(capital, ts) AS final_capital,
       arg_max(close, ts) / arg_min(close, ts) AS buy_hold, max(1 - capital / peak) AS max_drawdown
FROM peaks GROUP BY symbol"""
