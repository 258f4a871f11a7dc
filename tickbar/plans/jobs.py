"""Batch jobs: each reads its inputs with explicit schemas, writes its
tables under an output folder and returns what it wrote, read back.

Output folders default to the session's shared work folder
(``spark.checkpoint.dir``), one per job and input folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar import __version__
from tickbar.functions.timecols import parse_iso_instant, utc_date
from tickbar.functions.wire import encode_key, encode_value
from tickbar.operators import adhoc as AH
from tickbar.operators import bars as B
from tickbar.operators import forecast as M
from tickbar.operators import messages as MSG
from tickbar.operators import trades as TR
from tickbar.operators.predictions import read_predictions
from tickbar.session import output_dir
from tickbar.sources import sinks, tables


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """Default output folder of ``job`` for the inputs in ``root``.

    The name holds the package version: a stream resumes from its checkpoint
    in this folder, and a release that changes a table's layout or a
    stream's state must not resume from an older one.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return output_dir(spark, f"{job}-{tag}-v{__version__}")


def train_next_close_job(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Train one model per symbol from the vendor bars and publish the model
    table as a new version (readers switch to it in one step).  Returns the
    published table."""
    model_dir = model_dir or job_dir(spark, "models", root)
    history = tables.bar_history(spark, root)
    models = M.train_models(B.complete_bars(history))
    version = sinks.publish_version(models, model_dir)
    return spark.read.parquet(version)


def saved_models(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The current model table; trains it first when none is published."""
    model_dir = model_dir or job_dir(spark, "models", root)
    current = sinks.read_current(spark, model_dir)
    return current if current is not None else train_next_close_job(spark, root, model_dir)


def backfill_predictions_job(spark: SparkSession, root: str, model_dir: str | None = None,
                             out: str | None = None) -> DataFrame:
    """Score every complete vendor bar with its symbol's saved model and
    write the predictions table partitioned by day; a rerun replaces it."""
    out = out or job_dir(spark, "backfill", root)
    models = saved_models(spark, root, model_dir)
    bars = B.complete_bars(tables.bar_history(spark, root))
    scored = M.score(bars, models).withColumn("day", utc_date("ts"))
    return sinks.replace_table(scored.select("symbol", "ts", "open", "high", "low", "close", "volume",
                                             "predicted_price", "day"), out, ["day"]).drop("day")


def trades_to_bars_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build one-minute bars from all trades and write them partitioned by
    date; a rerun replaces the table."""
    out = out or job_dir(spark, "minute_bars", root)
    bars = TR.trades_to_bars(tables.trades(spark, root), 60).withColumn("date", utc_date("bar_ts"))
    return sinks.replace_table(bars, out, ["date"]).drop("date")


def read_topic(spark: SparkSession, root: str, kafka: dict[str, str] | None = None) -> DataFrame:
    """The whole bar topic, earliest to latest offsets.

    With ``kafka`` options (bootstrap servers and topic) it is read from the
    broker; otherwise from the stored messages table of the same shape.
    """
    if kafka:
        # minPartitions in ``kafka`` splits a hot topic partition over several tasks.
        return (spark.read.format("kafka").options(**kafka)
                .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return tables.bar_messages(spark, root)


def ingest_bar_messages_job(spark: SparkSession, root: str, out: str | None = None,
                            kafka: dict[str, str] | None = None) -> DataFrame:
    """Decode the whole topic once; write valid bars to a typed table
    (partitioned by bar day) and invalid messages, unchanged, with a reason
    to a rejects table.  Returns the valid bars."""
    out = out or job_dir(spark, "ingest", root)
    decoded = MSG.decode_messages(read_topic(spark, root, kafka),
                                  ["partition", "offset", "key", "value", "timestamp"]).persist()
    try:
        valid = (decoded.where("valid")
                 .select(*MSG.BAR_FIELDS, "partition", "offset", F.col("timestamp").alias("message_ts"))
                 .withColumn("day", utc_date("ts")))
        bars = sinks.replace_table(valid, f"{out}/bars", ["day"])
        (decoded.where(~F.col("valid"))
         .select("partition", "offset", "key", "value", "timestamp", "reason")
         .write.mode("overwrite").parquet(f"{out}/rejects"))
    finally:
        decoded.unpersist()
    return bars.drop("day")


def migrate_prediction_docs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move the document store into a typed predictions table partitioned by
    day, merged on _id so a rerun adds nothing; documents without a usable
    bar time go, unchanged, to a rejects table (also merged on _id)."""
    out = out or job_dir(spark, "migrated", root)
    docs = tables.prediction_docs(spark, root)
    typed = read_predictions(docs)
    good = typed.where(F.col("ts").isNotNull()).withColumn("day", utc_date("ts"))
    # A document may have moved to another day, or between the two tables.
    table = sinks.merge_table(good.select("_id", "symbol", "ts", "day", "open", "high", "low", "close", "volume",
                                          "predicted_price"), docs, f"{out}/predictions", ["_id"], "day")
    bad = docs.where(parse_iso_instant("timestamp").isNull()).withColumn("_bucket", F.lit(0))
    sinks.merge_table(bad, docs, f"{out}/rejects", ["_id"], "_bucket")
    return table.select("_id", "symbol", "ts", "day", "open", "high", "low", "close", "volume", "predicted_price")


def encoded_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every complete vendor bar as (symbol, ts, key, value)."""
    bars = B.complete_bars(tables.bar_history(spark, root))
    return bars.select("symbol", "ts", encode_key("symbol").alias("key"), encode_value().alias("value"))


def publish_bars(spark: SparkSession, root: str, out: str | None = None,
                 kafka: dict[str, str] | None = None) -> DataFrame:
    """Write every complete bar as a keyed JSON message to the topic (with
    ``kafka`` options) or to a folder of the same shape; returns the
    written messages decoded back to (symbol, ts, key, value)."""
    messages = encoded_bars(spark, root).select("key", "value")
    if kafka:
        messages.write.format("kafka").options(**kafka).save()
        return encoded_bars(spark, root)
    out = out or job_dir(spark, "published", root)
    messages.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    decoded = MSG.decode_messages(written, ["key", "value"])
    return decoded.select("symbol", "ts", "key", "value")


AGENT_SQL = """
WITH timed AS (
  SELECT symbol, ts, close, predicted_price, volume FROM {predictions} WHERE ts IS NOT NULL
), hourly AS (
  SELECT symbol, date_trunc('HOUR', ts) AS hour, count(*) AS documents, sum(volume) AS volume,
         avg(predicted_price - close) AS mean_gap
  FROM timed GROUP BY symbol, date_trunc('HOUR', ts)
)
SELECT symbol, hour, documents, volume, mean_gap FROM hourly
WHERE documents >= 20 ORDER BY volume DESC, symbol, hour
"""


def agent_query_job(spark: SparkSession, root: str, query: str = AGENT_SQL) -> DataFrame:
    """Run a caller-written multi-stage SQL query over the stored predictions
    (referenced as ``{predictions}``); all rows come back with outcome 'rows', or one
    row with outcome 'no rows'."""
    predictions = read_predictions(tables.prediction_docs(spark, root))
    return AH.with_outcome(AH.run_sql(spark, query, predictions=predictions))
