"""Run the streaming jobs over the stored tables as file streams.

Each function starts its stream with ``availableNow`` (process everything
there is, then stop), waits for it and returns the sink's table.  Outputs
and checkpoints live in one folder per job and input folder, so running
again resumes from the checkpoint and adds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.plans.jobs import job_dir, saved_models
from tickbar.schemas import BAR_HISTORY, BAR_MESSAGES, DEFAULT_FRAME_MINUTES, PREDICTION_DOCS, TRADES
from tickbar.operators.messages import rejected
from tickbar.sources import sinks, tables
from tickbar.streaming import jobs as S
from tickbar.streaming.sources import StreamSource


def _source(root: str, name: str, schema, max_files: int | None = None) -> StreamSource:
    """A file stream over one stored table.  The brace glob lets the file
    source accept a table stored as a single file as well as a folder."""
    path = f"{root.rstrip('/')}/{{{name}.parquet}}"
    return StreamSource(path=path, schema=schema, max_files_per_trigger=max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def score_bar_stream_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Score the bar topic as a stream with the saved per-symbol models."""
    base = base or job_dir(spark, "score_stream", root)
    models = saved_models(spark, root)
    _run(S.score_bar_stream(spark, _source(root, "bar_messages", BAR_MESSAGES), models,
                            f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out/predictions").select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "partition", "offset", "predicted_price")


def stream_rejects(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Score the topic as a stream and return the messages it quarantined,
    once every message is known to be scored or quarantined exactly once."""
    base = base or job_dir(spark, "score_stream", root)
    scored = score_bar_stream_job(spark, root, base)
    rejects = sinks.read_if_exists(spark, f"{base}/out/rejects")
    rejects = rejects.drop("batch_id") if rejects is not None else rejected(tables.bar_messages(spark, root)).limit(0)
    place = ["partition", "offset"]
    times = scored.select(*place).unionByName(rejects.select(*place)).groupBy(*place).count()
    topic = tables.bar_messages(spark, root).select(*place).withColumn("sent", F.lit(True))
    wrong = topic.join(times, place, "full").where("sent is null or count is null or count <> 1").count()
    if wrong:
        raise ValueError(f"{wrong} messages are not scored or quarantined exactly once")
    return rejects


def publish_latest_bar_job(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Send each symbol's newest complete bar; returns the last message per key."""
    base = base or job_dir(spark, "publish_latest", root)
    _run(S.publish_latest_bars(spark, _source(root, "bar_history", BAR_HISTORY), f"{base}/out",
                               f"{base}/checkpoint", trigger=None))
    return S.latest_messages(spark, f"{base}/out")


def dashboard_refresh_job(spark: SparkSession, root: str, minutes: int | None = DEFAULT_FRAME_MINUTES,
                          base: str | None = None) -> DataFrame:
    """Bring the dashboard's serving table up to date; returns it."""
    base = base or job_dir(spark, f"dashboard_{minutes}", root)
    _run(S.refresh_dashboard(spark, _source(root, "prediction_docs", PREDICTION_DOCS),
                             f"{base}/serving", f"{base}/checkpoint", minutes, trigger=None))
    return sinks.read_current(spark, f"{base}/serving")


def stream_trades_to_bars(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Minute bars kept up to date from the trade stream; returns the bar table."""
    base = base or job_dir(spark, "stream_bars", root)
    _run(S.stream_minute_bars(spark, _source(root, "trades", TRADES), f"{base}/bars", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/bars").drop("date", "hour")


def stream_latest_prediction(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Newest stored prediction per symbol, kept up to date; returns the serving table."""
    base = base or job_dir(spark, "stream_latest", root)
    _run(S.stream_latest_predictions(spark, _source(root, "prediction_docs", PREDICTION_DOCS),
                                     f"{base}/serving", f"{base}/checkpoint"))
    return (spark.read.parquet(f"{base}/serving")
            .select("symbol", "ts", "_id", "close", "predicted_price", "volume"))


