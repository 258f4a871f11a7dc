"""Jobs that combine several tables: the whole chain from training to serving,
predictions made up for or settled against what came next, and a training
history without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators import bars as B
from tickbar.operators import messages as MSG
from tickbar.operators import trades as TR
from tickbar.operators.forecast import score
from tickbar.operators.predictions import read_predictions, settled
from tickbar.schemas import FEATURES
from tickbar.plans.history import DROP_INCOMPLETE_SQL
from tickbar.plans.jobs import ingest_bar_messages_job, job_dir, saved_models, train_next_close_job
from tickbar.plans.predictions import READ_PREDICTIONS_SQL
from tickbar.plans.topic import VALID_TOPIC_BARS_SQL
from tickbar.plans.trades import TRADES_TO_MINUTE_BARS_SQL
from tickbar.session import WorkTables
from tickbar.sources import sinks, tables


def train_score_serve_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole chain once and return each symbol's newest prediction.

    Each step reads what the one before it has written: ``models`` (trained from
    the vendor bars), ``topic`` (valid bars and rejected messages),
    ``predictions`` (every valid bar scored, by day) and ``serving``.  A rerun
    replaces them all, so nothing is stored twice.
    """
    out = out or job_dir(spark, "chain", root)
    train_next_close_job(spark, root, f"{out}/models")
    models = sinks.read_current(spark, f"{out}/models")
    bars = ingest_bar_messages_job(spark, root, f"{out}/topic")
    scored = score(bars, models, symbols_present=True).withColumn("day", utc_date("ts"))
    stored = sinks.replace_table(scored, f"{out}/predictions", ["day"])
    newest = F.max(F.struct("ts", "partition", "offset", "close", "predicted_price", "volume")).alias("_newest")
    serving = (stored.groupBy("symbol").agg(newest, F.count("*").alias("predictions"))
               .select("symbol", "_newest.ts", "_newest.close", "_newest.predicted_price", "_newest.volume", "predictions"))
    return spark.read.parquet(sinks.publish_version(serving, f"{out}/serving"))


def catch_up_predictions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the bars that reached the topic while no scorer was running.

    The predictions table in ``out`` starts as a copy of the stored documents.
    Bars of the topic whose symbol and time it lacks are scored with the saved
    models and added, from the last message of each; a rerun finds none of them
    missing.  Returns all rows added so far.
    """
    out = out or job_dir(spark, "caught_up", root)
    columns = ["symbol", "ts", *FEATURES, "partition", "offset", "predicted_price"]
    stored = sinks.read_if_exists(spark, out)
    if stored is None:
        docs = read_predictions(tables.prediction_docs(spark, root))
        stored = sinks.replace_table(docs.withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("long"))
                                     .withColumn("day", utc_date("ts")), out, ["day"])
    last = F.max(F.struct("partition", "offset", *FEATURES)).alias("_last")
    sent = MSG.valid_bars(tables.bar_messages(spark, root)).groupBy("symbol", "ts").agg(last).select("symbol", "ts", "_last.*")
    missed = sent.join(stored.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    with WorkTables(spark, "caught-up") as work:   # a table can't be read and added to in one job
        added = work.write(score(missed, saved_models(spark, root), symbols_present=True).select(*columns, utc_date("ts").alias("day")))
        added.write.mode("append").partitionBy("day").parquet(out)
    return spark.read.schema(stored.schema).parquet(out).where("offset is not null").select(*columns)


def settle_predictions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settle every stored prediction against the vendor's next close and keep
    the outcomes by day, one row per document.  A later run changes only the
    rows whose outcome has changed: open predictions whose bar has come, bars
    that the vendor has revised, new documents."""
    out = out or job_dir(spark, "outcomes", root)
    outcomes = settled(read_predictions(tables.prediction_docs(spark, root)), B.complete_bars(tables.bar_history(spark, root)))
    columns = outcomes.columns
    outcomes = outcomes.withColumn("day", utc_date("ts"))
    stored = sinks.read_if_exists(spark, out)
    if stored is not None:
        same = stored.select("_id", F.struct(*columns).alias("_stored"))
        outcomes = (outcomes.join(same, "_id", "left").where(~F.struct(*columns).eqNullSafe(F.col("_stored"))).drop("_stored"))
    with WorkTables(spark, "outcomes") as work:
        changed = work.write(outcomes)
        return sinks.merge_table(changed, changed, out, ["_id"], "day").select(*columns)


def repair_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete the training history: each minute's bar from the vendor, else
    from the topic (its last message), else built from trades.  Writes the
    table by date; a rerun replaces it."""
    out = out or job_dir(spark, "repaired", root)
    topic = MSG.valid_bars(tables.bar_messages(spark, root))
    sent = F.array(F.col("partition").cast("long"), "offset")
    from_trades = TR.trades_to_bars(tables.trades(spark, root), 60).withColumnRenamed("bar_ts", "ts")
    bars = B.by_priority({"vendor": B.complete_bars(tables.bar_history(spark, root)), "topic": topic.withColumn("_version", sent),
                          "trades": B.drop_incomplete(from_trades)})
    return sinks.replace_table(bars.withColumn("date", utc_date("ts")), out, ["date"]).drop("date")


# Expected-result SQL (DuckDB) for the jobs above; tests compare the two.
SETTLE_PREDICTIONS_SQL = f"""
WITH docs AS ({READ_PREDICTIONS_SQL}), bars AS ({DROP_INCOMPLETE_SQL}),
later AS (
  SELECT d._id, min(b.ts) AS settled_ts, arg_min(b.close, b.ts) AS actual_close
  FROM docs d JOIN bars b ON b.symbol = d.symbol AND b.ts > d.ts GROUP BY d._id)
SELECT _id, symbol, ts, predicted_price, settled_ts, actual_close, predicted_price - actual_close AS err
FROM docs LEFT JOIN later USING (_id)"""

REPAIR_HISTORY_SQL = f"""
WITH vendor AS ({DROP_INCOMPLETE_SQL}), topic AS ({VALID_TOPIC_BARS_SQL}), built AS ({TRADES_TO_MINUTE_BARS_SQL}),
every AS (
  SELECT symbol, ts, open, high, low, close, volume, 'vendor' AS source, 1 AS rank, 0 AS p, 0 AS o FROM vendor
  UNION ALL
  SELECT symbol, ts, open, high, low, close, volume, 'topic', 2, "partition", "offset" FROM topic
  UNION ALL
  SELECT symbol, bar_ts, open, high, low, close, volume, 'trades', 3, 0, 0 FROM built
  WHERE (isfinite(open) OR isinf(open)) AND (isfinite(high) OR isinf(high))
    AND (isfinite(low) OR isinf(low)) AND (isfinite(close) OR isinf(close)))
SELECT symbol, ts, open, high, low, close, volume, source FROM every
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY rank, p DESC, o DESC) = 1"""
