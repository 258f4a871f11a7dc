"""Table schemas, the model's feature order and the dashboard time frames."""

from __future__ import annotations

from pyspark.sql import types as T

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("cond", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BAR_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The columns a Kafka source returns, stored the same way offline.
BAR_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

PREDICTION_DOCS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("predicted_price", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
])

TABLES = {
    "trades": TRADES,
    "bar_history": BAR_HISTORY,
    "bar_messages": BAR_MESSAGES,
    "prediction_docs": PREDICTION_DOCS,
}

# One typed bar per symbol and minute.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# The fields of one bar message value, widened to 64 bits.
WIRE_VALUE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# The same fields as a scorer with 32-bit numbers reads them.
WIRE_VALUE_32BIT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.FloatType()),
    T.StructField("high", T.FloatType()),
    T.StructField("low", T.FloatType()),
    T.StructField("close", T.FloatType()),
    T.StructField("volume", T.IntegerType()),
])

# The model's features, in the order its weights are stored.
FEATURES = ["open", "high", "low", "close", "volume"]

PRICE_COLUMNS = ["open", "high", "low", "close"]

MODELS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("r2", T.DoubleType()),
])

# Dashboard time frames: label and length in minutes.  A month is 30 days,
# a year 365, and "All Time" is a large finite bound (about 694 days).
TIME_FRAMES = [
    ("1 Minute", 1),
    ("3 Minutes", 3),
    ("5 Minutes", 5),
    ("10 Minutes", 10),
    ("15 Minutes", 15),
    ("30 Minutes", 30),
    ("1 Hour", 60),
    ("2 Hours", 120),
    ("4 Hours", 240),
    ("6 Hours", 360),
    ("12 Hours", 720),
    ("24 Hours", 1440),
    ("1 Week", 10080),
    ("1 Month", 43200),
    ("1 Year", 525600),
    ("All Time", 999999),
]

FRAME_MINUTES = [minutes for _, minutes in TIME_FRAMES]

DEFAULT_FRAME_MINUTES = 5
