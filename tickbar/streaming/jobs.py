"""The streaming jobs.

Every job checkpoints its progress (and state) under ``checkpoint`` and
writes through ``foreachBatch`` with batch-keyed overwrites or merges, so a
replayed micro-batch rewrites the same rows instead of adding new ones and
a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.functions.timecols import minutes_before, utc_date, utc_hour
from tickbar.functions.wire import decode_frame, encode_key, encode_value
from tickbar.operators import forecast as M
from tickbar.operators import predictions as P
from tickbar.operators.bars import drop_incomplete, latest_bar
from tickbar.operators.ordering import null_safe_join, with_position
from tickbar.operators.trades import dedupe_trades, trades_to_bars
from tickbar.schemas import DEFAULT_FRAME_MINUTES, FEATURES
from tickbar.session import WorkTables, remove_own_folder
from tickbar.sources import sinks
from tickbar.streaming.sources import StreamSource, start

MESSAGE_FIELDS = ["symbol", "ts", *FEATURES]


def score_bar_stream(spark: SparkSession, source: StreamSource, models: DataFrame, out: str,
                     checkpoint: str, trigger: str | None = None):
    """Decode, validate and score every message of the topic.

    The model table is read once, before the stream starts, hash-partitioned
    by symbol and kept (memory, then disk); each micro-batch joins it on
    symbol, as a broadcast while it is small, otherwise by shuffling only
    the batch to the snapshot's partitioning.  Valid bars go to ``out/predictions`` and invalid messages with
    a reason to ``out/rejects``, both partitioned by batch id, so replaying
    a batch overwrites its own partition.  No watermark: late and repeated
    bars are stored like any other.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    snapshot = models.select("symbol", "weights", "intercept").repartition(partitions, "symbol").persist()
    snapshot.count()
    decoded = decode_frame(source.read(spark), "key", "value",
                           ["key", "value", "topic", "partition", "offset", "timestamp"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.where("valid").select(*MESSAGE_FIELDS, "partition", "offset")
            scored = M.score(valid, snapshot, symbols_present=True).withColumn("batch_id", F.lit(batch_id))
            sinks.overwrite_partitions(scored, f"{out}/predictions", ["batch_id"])
            bad = (batch.where(~F.col("valid"))
                   .select("partition", "offset", "key", "value", "timestamp", "reason")
                   .withColumn("batch_id", F.lit(batch_id)))
            sinks.overwrite_partitions(bad, f"{out}/rejects", ["batch_id"])
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def publish_latest_bars(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                        trigger: str | None = "60 seconds", kafka: dict[str, str] | None = None):
    """Send each symbol's newest complete bar whenever it differs from the last one sent.

    Two tables beside ``out`` are remembered across restarts: the newest
    download of every bar (``out``_bars, by day), and the last message of each
    symbol with its bar time (``out``_sent).  A micro-batch reads and rewrites
    the days that it touches.  Only when a download makes a sent bar
    incomplete are earlier days searched for the one before it.  A symbol left
    without a complete bar gets a NULL value, which withdraws its message.
    Messages go to the topic (with ``kafka`` options) or to ``out``,
    partitioned by batch id.
    """
    bars, sent = f"{out.rstrip('/')}_bars", f"{out.rstrip('/')}_sent"
    download = F.struct("fetched_at", *FEATURES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with WorkTables(spark, "latest-bars") as tables:
            new = tables.write(batch.select("symbol", "bar_ts", download.alias("bar"), utc_date("bar_ts").alias("day")))
            if new.isEmpty():
                return
            stored = sinks.read_if_exists(spark, bars)
            known = new if stored is None else new.unionByName(sinks.in_partitions(stored, new, ["day"]))
            days = tables.write(known.groupBy("symbol", "bar_ts", "day").agg(F.max("bar").alias("bar")))
            sinks.overwrite_partitions(days, bars, ["day"])

            last = sinks.read_if_exists(spark, sent)
            if last is None:
                last = spark.createDataFrame([], "symbol string, ts timestamp, key binary, value binary")
            last = last.select("symbol", F.col("ts").alias("last_ts"), F.col("value").alias("last_value"))
            newest = tables.write(new.select("symbol").distinct().join(_newest_complete(days), "symbol", "left")
                                  .join(last, "symbol", "left"))
            # Nothing changed outside these days, so a bar from them that isn't older than the last one sent is the newest.
            ahead = F.col("last_ts").isNull() | F.coalesce(F.col("ts") >= F.col("last_ts"), F.lit(False))
            withdrawn = tables.write(newest.where(~ahead).select("symbol", "last_ts", "last_value").join(
                days.select("symbol", F.col("bar_ts").alias("last_ts")), ["symbol", "last_ts"], "left_semi"))
            latest = newest.where(ahead)
            if not withdrawn.isEmpty():
                latest = latest.unionByName(_bars_before(spark.read.parquet(bars), withdrawn, tables))
            value = F.when(F.col("ts").isNotNull(), encode_value())
            changed = tables.write(latest.select("symbol", "ts", encode_key("symbol").alias("key"), value.alias("value"), "last_value")
                                   .where(~F.col("value").eqNullSafe(F.col("last_value"))).drop("last_value"))
            messages = changed.select("key", "value")
            if kafka:
                messages.write.format("kafka").options(**kafka).save()
            else:
                sinks.overwrite_partitions(messages.withColumn("batch_id", F.lit(batch_id)), out, ["batch_id"])
            sinks.merge_by_key(changed.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(16)).cast("int")),
                               sent, ["key"], "bucket")

    writer = source.read(spark).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def _newest_complete(downloads: DataFrame) -> DataFrame:
    """Each symbol's newest complete bar among the newest downloads."""
    return latest_bar(drop_incomplete(downloads.select("symbol", F.col("bar_ts").alias("ts"), *[f"bar.{f}" for f in FEATURES])))


# Days before a withdrawn bar that are searched before all older ones.
NEAR_DAYS = 7


def _bars_before(downloads: DataFrame, withdrawn: DataFrame, tables: WorkTables) -> DataFrame:
    """The ``withdrawn`` symbols (symbol, last_ts, last_value) with the newest
    complete bar before last_ts, or nulls: from the days just before, and for
    symbols that have none there from all days."""
    first, last = withdrawn.agg(F.date_sub(F.min(utc_date("last_ts")), NEAR_DAYS), F.max(utc_date("last_ts"))).first()
    near = downloads.where(F.col("day").between(F.lit(first), F.lit(last)))
    older = downloads.where(F.col("day") < F.lit(first))

    def search(days: DataFrame, symbols: DataFrame) -> DataFrame:
        return symbols.join(_newest_complete(days.join(symbols.select("symbol"), "symbol", "left_semi")), "symbol", "left")

    found = tables.write(search(near, withdrawn))
    missing = found.where("ts is null").select(*withdrawn.columns)
    if missing.isEmpty():
        return found
    return found.where("ts is not null").unionByName(search(older, missing))


def latest_messages(spark: SparkSession, out: str) -> DataFrame:
    """What a compacted topic keeps: per key the last message sent, unless it
    was withdrawn."""
    sent = spark.read.parquet(out)
    last = sent.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return last.where(F.col("value").isNotNull())


def serving_rows(preds: DataFrame, minutes: int | None = DEFAULT_FRAME_MINUTES) -> DataFrame:
    """The dashboard's serving table: each symbol's trailing-window rows with
    a position and the latest close, prediction and volume on every row.

    Every window starts at or after the smallest anchor minus the frame, so
    that bound is applied to the store as a literal first: on a store
    partitioned by ``day`` it prunes partitions, and it shrinks the join input
    on any store.
    """
    latest = P.latest_per_symbol(preds)
    rows = P.timed(preds)
    if minutes is not None:
        rows = P.in_reach(rows, latest, minutes)
    anchors = latest.select("symbol", F.col("ts").alias("_anchor"),
                            F.col("close").alias("latest_close"),
                            F.col("predicted_price").alias("latest_predicted"),
                            F.col("volume").alias("latest_volume"))
    joined = null_safe_join(rows, anchors, ["symbol"])
    if minutes is not None:
        joined = joined.where(F.col("ts") >= minutes_before("_anchor", minutes))
    positioned = with_position(joined, ["symbol"], ["ts", "_id"], utc_date("ts"))
    return positioned.select("symbol", "_id", "ts", "open", "high", "low", "close",
                             F.col("position").cast("int").alias("position"),
                             "latest_close", "latest_predicted", "latest_volume")


def refresh_dashboard(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                      minutes: int | None = DEFAULT_FRAME_MINUTES, trigger: str | None = "60 seconds"):
    """Every trigger, bring the serving table up to date with the new documents.

    A symbol's newest time only grows, so its next window holds nothing but
    rows of the last one and new documents.  Each micro-batch therefore reads
    the windows that the one before it left (``out``_windows, one folder per
    batch) and never the store; a replayed batch starts from the same windows
    and gives the same table.  A new checkpoint starts from the first document.

    The table is published as a new version under ``out``: readers
    (``read_current``) never find it missing.  Versions and windows that this
    run has replaced are removed one refresh later.
    """
    windows = f"{out.rstrip('/')}_windows"
    replaced: list[list[str]] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with WorkTables(spark, "dashboard") as tables:
            rows = tables.write(P.timed(P.read_predictions(batch)))
            if batch_id > 0:
                rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{windows}/batch={batch_id - 1}"))
            kept = f"{windows}/batch={batch_id}"
            P.trailing_window(rows, minutes).write.mode("overwrite").parquet(kept)
        replaced.append([kept, sinks.publish_version(serving_rows(spark.read.parquet(kept), None), out)])
        if len(replaced) > 2:
            for old in replaced.pop(0):
                remove_own_folder(spark, old)

    writer = source.read(spark).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def stream_minute_bars(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                       trigger: str | None = None):
    """Keep one-minute bars up to date from the trade stream.

    The trades themselves are the state: each micro-batch is merged by
    trade_id into the table ``out``_trades, and the hours that it touched are
    built anew from there.  So a trade updates its minute however late it
    comes, copies count once, and a replayed batch changes nothing.  Both
    tables are partitioned by date and hour; a micro-batch usually rewrites
    the current hour only.
    """
    hour = ["date", "hour"]
    kept = f"{out.rstrip('/')}_trades"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        trades = (dedupe_trades(batch, ["trade_id", "symbol", "ts", "seq", "price", "size"])
                  .where(F.col("price").isNotNull() & F.col("size").isNotNull())
                  .withColumn("date", utc_date("ts")).withColumn("hour", utc_hour("ts")))
        sinks.merge_by_key(trades, kept, ["trade_id"], hour, session=spark)
        stored = sinks.read_if_exists(spark, kept)
        if stored is not None:
            with WorkTables(spark, "touched-hours") as tables:
                touched = tables.write(trades.select(*hour).distinct())
                bars = trades_to_bars(sinks.in_partitions(stored, touched, hour), 60)
                sinks.overwrite_partitions(bars.withColumn("date", utc_date("bar_ts"))
                                           .withColumn("hour", utc_hour("bar_ts")), out, hour)

    writer = source.read(spark).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def stream_latest_predictions(spark: SparkSession, source: StreamSource, out: str, checkpoint: str,
                              buckets: int = 16, trigger: str | None = None):
    """Keep per symbol the newest stored prediction (greatest (ts, _id)).

    A streaming aggregate holds one row per symbol in checkpointed state; a
    late document cannot win because the maximum only grows.  Changed
    symbols are merged into the serving table, which is partitioned into
    ``buckets`` hash buckets of the symbol so a merge rewrites only the
    buckets it touches.
    """
    docs = P.read_predictions(source.read(spark)).where(F.col("ts").isNotNull())
    latest = (docs.groupBy("symbol")
              .agg(F.max(F.struct("ts", "_id", "close", "predicted_price", "volume")).alias("_top"))
              .select("symbol", "_top.ts", "_top._id", "_top.close", "_top.predicted_price", "_top.volume"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(F.coalesce("symbol", F.lit(""))), F.lit(buckets)).cast("int")
        sinks.merge_by_key(batch.withColumn("bucket", bucket), out, ["symbol"], "bucket", session=spark)

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


