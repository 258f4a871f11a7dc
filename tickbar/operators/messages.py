"""Bar messages from the topic: decoding, quarantine and topic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbar.functions.timecols import MICROS_PER_SECOND, utc_date
from tickbar.functions.wire import decode_frame
from tickbar.schemas import FEATURES, WIRE_VALUE_32BIT

BAR_FIELDS = ["symbol", "ts", *FEATURES]


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with ``valid``, ``reason`` and the decoded bar fields
    (NULL on invalid rows), plus the message columns named in ``keep``."""
    keep = keep if keep is not None else ["partition", "offset"]
    return decode_frame(messages, "key", "value", keep)


def valid_bars(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded bars of the valid messages only."""
    keep = keep if keep is not None else ["partition", "offset"]
    decoded = decode_messages(messages, keep)
    return decoded.where("valid").select(*BAR_FIELDS, *keep)


def narrowed_bars(messages: DataFrame, schema: T.StructType = WIRE_VALUE_32BIT, keep: list[str] | None = None) -> DataFrame:
    """Valid messages with their numbers in the types of ``schema``.

    Prices become the nearest value of their type, infinite beyond its range;
    a volume that doesn't fit becomes NULL.  ``narrowed`` tells whether any
    number of the message differs from what was sent.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    bars = valid_bars(messages, keep)
    narrow = {f: F.col(f).try_cast(schema[f].dataType) for f in FEATURES}
    differs = [~F.coalesce(value.cast(bars.schema[f].dataType) == F.col(f), F.lit(False)) for f, value in narrow.items()]
    narrowed = differs[0]
    for d in differs[1:]:
        narrowed = narrowed | d
    return bars.select(*keep, "symbol", "ts", *[value.alias(f) for f, value in narrow.items()], narrowed.alias("narrowed"))


def rejected(messages: DataFrame) -> DataFrame:
    """Invalid messages, unchanged, with the first problem found."""
    decoded = decode_messages(messages, ["partition", "offset", "key", "value", "timestamp"])
    return decoded.where(~F.col("valid")).select("partition", "offset", "key", "value", "timestamp", "reason")


def duplicate_report(bars: DataFrame) -> DataFrame:
    """Per symbol: valid messages, distinct bar times, distinct bars,
    resent copies and bar times carrying more than one distinct bar.

    Computed as three nested aggregates (bar, bar time, symbol) rather than
    several COUNT DISTINCTs, so each level pre-aggregates map-side.
    """
    per_bar = bars.groupBy(*BAR_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    per_time = per_bar.groupBy("symbol", "ts").agg(F.sum("_copies").alias("_messages"),
                                                   F.count(F.lit(1)).alias("_bars"))
    return (per_time.groupBy("symbol")
            .agg(F.sum("_messages").alias("messages"),
                 F.count(F.lit(1)).alias("bar_times"),
                 F.sum("_bars").alias("distinct_bars"),
                 F.count(F.when(F.col("_bars") > 1, 1)).alias("revised_times"))
            .withColumn("copies", F.col("messages") - F.col("distinct_bars"))
            .select("symbol", "messages", "bar_times", "distinct_bars", "copies", "revised_times"))


def lag_report(bars: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per symbol and UTC day of the bar: message time minus bar time."""
    lag_us = F.unix_micros("message_ts") - F.unix_micros("ts")
    return (bars.withColumn("_lag_us", lag_us)
            .withColumn("day", utc_date("ts"))
            .groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("_lag_us") > F.lit(late_seconds * MICROS_PER_SECOND), 1)).alias("late"),
                 F.floor(F.max("_lag_us") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_lag_seconds"),
                 (F.avg("_lag_us") / F.lit(MICROS_PER_SECOND)).alias("avg_lag_seconds")))


def newest_per_bar_time(bars: DataFrame) -> DataFrame:
    """Per (symbol, ts) the topic bar with the greatest (partition, offset)."""
    newest = F.max(F.struct("partition", "offset", *FEATURES)).alias("_m")
    return (bars.groupBy("symbol", "ts").agg(newest)
            .select("symbol", "ts", *[F.col(f"_m.{f}").alias(f) for f in FEATURES]))


def reconcile(topic_bars: DataFrame, history_bars: DataFrame) -> DataFrame:
    """Per symbol: bar times on both sides, equal bars among them, and times
    on one side only.  A full outer join on (symbol, ts) spreads every
    symbol over many tasks; the per-symbol counts are then algebraic."""
    t = newest_per_bar_time(topic_bars).select("symbol", "ts", F.struct(*FEATURES).alias("_t"))
    h = history_bars.select("symbol", "ts", F.struct(*FEATURES).alias("_h"))
    both = t.join(h, ["symbol", "ts"], "full_outer")
    return (both.groupBy("symbol")
            .agg(F.count(F.when(F.col("_t").isNotNull() & F.col("_h").isNotNull(), 1)).alias("both"),
                 F.count(F.when(F.col("_t") == F.col("_h"), 1)).alias("same"),
                 F.count(F.when(F.col("_h").isNull(), 1)).alias("topic_only"),
                 F.count(F.when(F.col("_t").isNull(), 1)).alias("history_only")))


def unmodelled(topic_bars: DataFrame, models: DataFrame) -> DataFrame:
    """Symbols seen on the topic with no model row."""
    seen = (topic_bars.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return seen.join(models.select("symbol"), "symbol", "left_anti")
