"""Queries over the bar topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbar.operators import bars as B
from tickbar.operators import messages as MSG
from tickbar.plans.history import model_symbols
from tickbar.plans.jobs import job_dir
from tickbar.sources import tables


def decode_bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded, with a validity flag."""
    decoded = MSG.decode_messages(tables.bar_messages(spark, root))
    return decoded.select("partition", "offset", "valid", *MSG.BAR_FIELDS)


def decode_bars_32bit(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages as a scorer with 32-bit numbers reads them, and whether that changes them."""
    return MSG.narrowed_bars(tables.bar_messages(spark, root))


def reject_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the invalid messages, unchanged and with a reason, to the rejects
    table, and return it."""
    rejects = MSG.rejected(tables.bar_messages(spark, root))
    out = job_dir(spark, "rejects", root)
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.schema(rejects.schema).parquet(out)


def valid_topic_bars(spark: SparkSession, root: str) -> DataFrame:
    return MSG.valid_bars(tables.bar_messages(spark, root), ["partition", "offset", "timestamp"])


def message_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: valid messages, distinct bars and resent copies."""
    return MSG.duplicate_report(valid_topic_bars(spark, root))


def message_lag_report(spark: SparkSession, root: str, late_seconds: int = 300) -> DataFrame:
    """Per symbol and day: how long after the bar its message was sent."""
    bars = valid_topic_bars(spark, root).withColumnRenamed("timestamp", "message_ts")
    return MSG.lag_report(bars, late_seconds)


def unmodelled_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols on the topic that have no trained model."""
    return MSG.unmodelled(valid_topic_bars(spark, root), model_symbols(spark, root))


def bar_message_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: topic bars against vendor history bars."""
    history = B.complete_bars(tables.bar_history(spark, root))
    return MSG.reconcile(valid_topic_bars(spark, root), history)


# Expected-result SQL (DuckDB) for the queries above; tests compare the two.
_DECODED_SQL = r"""
decoded_raw AS (
  SELECT "partition", "offset", "timestamp" AS message_ts,
         upper(trim(decode(key))) AS sym, trim(decode(value)) AS txt
  FROM bar_messages),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM decoded_raw),
fields AS (
  SELECT *,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN trim(json_extract_string(j, '$.timestamp')) END AS ts_text,
    CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.open') AS DOUBLE) END AS o,
    CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.high') AS DOUBLE) END AS h,
    CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.low') AS DOUBLE) END AS l,
    CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.close') AS DOUBLE) END AS c,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.volume') AS BIGINT) END AS v
  FROM parsed),
judged AS (
  SELECT *, CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
                 THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS bar_ts
  FROM fields),
decoded AS (
  SELECT "partition", "offset", message_ts,
         coalesce(sym <> '' AND bar_ts IS NOT NULL AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c)
                  AND v IS NOT NULL, false) AS valid,
         sym, bar_ts, o, h, l, c, v
  FROM judged),
valid_bars AS (
  SELECT "partition", "offset", message_ts, sym AS symbol, bar_ts AS ts, o AS open, h AS high, l AS low,
         c AS close, v AS volume
  FROM decoded WHERE valid)"""

DECODE_BAR_MESSAGES_SQL = f"""
WITH {_DECODED_SQL}
SELECT "partition", "offset", valid,
       CASE WHEN valid THEN sym END AS symbol, CASE WHEN valid THEN bar_ts END AS ts,
       CASE WHEN valid THEN o END AS open, CASE WHEN valid THEN h END AS high,
       CASE WHEN valid THEN l END AS low, CASE WHEN valid THEN c END AS close,
       CASE WHEN valid THEN v END AS volume
FROM decoded"""

VALID_TOPIC_BARS_SQL = f'WITH {_DECODED_SQL} SELECT "partition", "offset", symbol, ts, open, high, low, close, volume FROM valid_bars'

DECODE_BARS_32BIT_SQL = f"""
WITH {_DECODED_SQL},
narrow AS (
  SELECT *, CAST(open AS FLOAT) AS o, CAST(high AS FLOAT) AS h, CAST(low AS FLOAT) AS l, CAST(close AS FLOAT) AS c,
         TRY_CAST(volume AS INTEGER) AS v
  FROM valid_bars)
SELECT "partition", "offset", symbol, ts, o AS open, h AS high, l AS low, c AS close, v AS volume,
       o::DOUBLE <> open OR h::DOUBLE <> high OR l::DOUBLE <> low OR c::DOUBLE <> close OR v IS NULL AS narrowed
FROM narrow"""

MESSAGE_DUPLICATE_REPORT_SQL = f"""
WITH {_DECODED_SQL},
per_time AS (
  SELECT symbol, ts, count(*) AS messages,
         count(*) AS n_rows, count(DISTINCT (open, high, low, close, volume)) AS bars
  FROM valid_bars GROUP BY symbol, ts)
SELECT symbol, sum(messages)::BIGINT AS messages, count(*) AS bar_times, sum(bars)::BIGINT AS distinct_bars,
       (sum(messages) - sum(bars))::BIGINT AS copies, count(*) FILTER (WHERE bars > 1) AS revised_times
FROM per_time GROUP BY symbol"""

MESSAGE_LAG_REPORT_SQL = f"""
WITH {_DECODED_SQL},
lagged AS (SELECT *, epoch_us(message_ts) - epoch_us(ts) AS lag_us, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
           FROM valid_bars)
SELECT symbol, day, count(*) AS messages, count(*) FILTER (WHERE lag_us > 300000000) AS late,
       floor(max(lag_us) / 1000000.0)::BIGINT AS max_lag_seconds, avg(lag_us) / 1000000.0 AS avg_lag_seconds
FROM lagged GROUP BY symbol, day"""

BAR_MESSAGE_RECONCILE_SQL = f"""
WITH {_DECODED_SQL},
topic AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM valid_bars) WHERE rn = 1),
newest AS (
  SELECT symbol, bar_ts AS ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_at DESC) AS rn
    FROM bar_history) WHERE rn = 1),
history AS (
  SELECT * FROM newest
  WHERE open IS NOT NULL AND (isfinite(open) OR isinf(open)) AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
    AND low IS NOT NULL AND (isfinite(low) OR isinf(low)) AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
    AND volume IS NOT NULL),
joined AS (
  SELECT coalesce(t.symbol, h.symbol) AS symbol, t.ts AS t_ts, h.ts AS h_ts,
         (t.open = h.open AND t.high = h.high AND t.low = h.low AND t.close = h.close AND t.volume = h.volume) AS equal
  FROM topic t FULL OUTER JOIN history h ON t.symbol = h.symbol AND t.ts = h.ts)
SELECT symbol, count(*) FILTER (WHERE t_ts IS NOT NULL AND h_ts IS NOT NULL) AS both,
       count(*) FILTER (WHERE t_ts IS NOT NULL AND h_ts IS NOT NULL AND equal) AS same,
       count(*) FILTER (WHERE h_ts IS NULL) AS topic_only, count(*) FILTER (WHERE t_ts IS NULL) AS history_only
FROM joined GROUP BY symbol"""

UNMODELLED_SYMBOLS_SQL = f"""
WITH {_DECODED_SQL},
newest AS (
  SELECT symbol, bar_ts AS ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_at DESC) AS rn
    FROM bar_history) WHERE rn = 1),
history AS (
  SELECT * FROM newest
  WHERE open IS NOT NULL AND (isfinite(open) OR isinf(open)) AND high IS NOT NULL AND (isfinite(high) OR isinf(high))
    AND low IS NOT NULL AND (isfinite(low) OR isinf(low)) AND close IS NOT NULL AND (isfinite(close) OR isinf(close))
    AND volume IS NOT NULL),
modelled AS (SELECT symbol FROM history GROUP BY symbol HAVING count(*) >= 3)
SELECT symbol, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_bars WHERE symbol NOT IN (SELECT symbol FROM modelled) GROUP BY symbol"""
