"""Streams equal their batch twins, across restarts and replayed batches."""

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import diff, duck
from tests.conftest import data_dir
from tickbar.functions.wire import encode_key, encode_value

from tickbar.operators import predictions as P
from tickbar.plans import history, jobs, predictions, streams
from tickbar.schemas import BAR_HISTORY, BAR_MESSAGES, MODELS, PREDICTION_DOCS, TRADES
from tickbar.sources import tables
from tickbar.streaming import jobs as S
from tickbar.streaming.sources import StreamSource

UTC = dt.timezone.utc


def at(h, m):
    return dt.datetime(2024, 1, 2, h, m, tzinfo=UTC)


def write_messages(spark, folder, name, bars, first_offset):
    rows = [("AAA", ts, c, c, c, c, 100) for ts, c in bars]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint")
    msgs = df.select(encode_key("symbol").alias("key"), encode_value().alias("value")).collect()
    table = pa.table({
        "key": [m.key for m in msgs], "value": [m.value for m in msgs], "topic": ["bars"] * len(msgs),
        "partition": pa.array([0] * len(msgs), pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + len(msgs)), pa.int64()),
        "timestamp": pa.array([ts for ts, _ in bars], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(msgs), pa.int32())})
    pq.write_table(table, os.path.join(folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_score_stream_sequence_with_restarts_and_replay(spark, scratch):
    source_dir = os.path.join(scratch, "topic")
    os.makedirs(source_dir)
    models = spark.createDataFrame([("AAA", ["open", "high", "low", "close", "volume"], [0.0, 0.0, 0.0, 1.0, 0.0],
                                     0.5, 10, 2, None)], MODELS)
    source = StreamSource(path=source_dir, schema=BAR_MESSAGES)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    batches = [[(at(14, 30), 1.0), (at(14, 31), 2.0)], [(at(14, 31), 2.5), (at(15, 0), 3.0)],
               [(at(14, 32), 9.0), (at(15, 1), 4.0)]]
    offset = 0
    for i, bars in enumerate(batches):
        write_messages(spark, source_dir, f"part-{i}.parquet", bars, offset)
        offset += len(bars)
        run(S.score_bar_stream(spark, source, models, out, ckpt))
    preds = sorted(r.predicted_price for r in spark.read.parquet(f"{out}/predictions").collect())
    assert preds == [1.5, 2.5, 3.0, 3.5, 4.5, 9.5]
    # Forget that the last batch committed, as after a crash between the
    # write and the commit: the restart replays it and adds no rows.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run(S.score_bar_stream(spark, source, models, out, ckpt))
    assert spark.read.parquet(f"{out}/predictions").count() == 6


def test_publish_latest_emits_only_newer_bars(spark, scratch):
    source_dir = os.path.join(scratch, "history")
    os.makedirs(source_dir)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    batches = [[(at(14, 30), 1.0), (at(14, 31), 2.0)], [(at(14, 31), 2.5), (at(15, 0), 3.0)],
               [(at(14, 32), 9.0), (at(15, 1), 4.0)]]
    emitted = []
    for i, bars in enumerate(batches):
        fetched = at(20, 0) + dt.timedelta(minutes=i)
        stamp = pa.timestamp("us", tz="UTC")
        table = pa.table({
            "symbol": ["AAA"] * len(bars), "bar_ts": pa.array([ts for ts, _ in bars], stamp),
            **{c: pa.array([p for _, p in bars], pa.float64()) for c in ["open", "high", "low", "close"]},
            "volume": pa.array([100] * len(bars), pa.int64()), "fetched_at": pa.array([fetched] * len(bars), stamp)})
        pq.write_table(table, os.path.join(source_dir, f"part-{i}.parquet"))
        run(S.publish_latest_bars(spark, StreamSource(path=source_dir, schema=BAR_HISTORY), out, ckpt, trigger=None))
        sent = spark.read.parquet(out).where(F.col("batch_id") == i).collect()
        emitted.append([json.loads(r.value)["close"] for r in sent])
    assert emitted == [[2.0], [3.0], [4.0]]
    latest = S.latest_messages(spark, out).first()
    assert json.loads(latest.value)["timestamp"] == "2024-01-02 15:01:00+00:00"


def split_by_received(folder, target, parts):
    """The trades table cut into ``parts`` files in capture order."""
    trades = pq.read_table(f"{folder}/trades.parquet").sort_by("received_at")
    os.makedirs(target)
    size = trades.num_rows // parts + 1
    for i in range(parts):
        pq.write_table(trades.slice(i * size, size), os.path.join(target, f"part-{i}.parquet"))


def test_stream_bars_equal_batch_bars_across_a_restart(spark, scratch):
    folder = data_dir("odd")
    source_dir = os.path.join(scratch, "trades")
    split_by_received(folder, source_dir, 4)
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    os.replace(os.path.join(source_dir, "part-3.parquet"), os.path.join(held, "part-3.parquet"))
    source = StreamSource(path=source_dir, schema=TRADES, max_files_per_trigger=1)
    out, ckpt = os.path.join(scratch, "bars"), os.path.join(scratch, "ckpt")
    run(S.stream_minute_bars(spark, source, out, ckpt))
    os.replace(os.path.join(held, "part-3.parquet"), os.path.join(source_dir, "part-3.parquet"))
    run(S.stream_minute_bars(spark, source, out, ckpt))
    from tickbar.plans.trades import TRADES_TO_MINUTE_BARS_SQL

    assert diff(spark.read.parquet(out).drop("date", "hour"), duck(folder), TRADES_TO_MINUTE_BARS_SQL) is None


def test_latest_prediction_stream_equals_batch(spark, scratch):
    folder = data_dir("odd")
    got = streams.stream_latest_prediction(spark, folder, scratch)
    want = P.latest_per_symbol(predictions.read_predictions(spark, folder)).select(
        "symbol", "ts", "_id", "close", "predicted_price", "volume")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dashboard_serving_table(spark, scratch):
    folder = data_dir("sf0.01")
    serving = streams.dashboard_refresh_job(spark, folder, 5, scratch)
    candles = predictions.candlestick_series(spark, folder)
    assert serving.select("symbol", "position", "ts", "open", "high", "low", "close").exceptAll(candles).count() == 0
    assert serving.count() == candles.count()
    latest = {r.symbol: r for r in predictions.latest_insight(spark, folder).collect()}
    for r in serving.collect():
        assert r.latest_volume == latest[r.symbol].volume


def test_publish_latest_job_matches_latest_bar(spark, scratch):
    folder = data_dir("sf0.01")
    sent = {r.key: json.loads(r.value) for r in streams.publish_latest_bar_job(spark, folder, scratch).collect()}
    latest = history.latest_bar(spark, folder).collect()
    assert len(sent) == len(latest)
    for r in latest:
        msg = sent[r.symbol.encode()]
        assert (msg["close"], msg["volume"]) == (r.close, r.volume)


def test_score_stream_job_covers_valid_messages(spark, scratch):
    folder = data_dir("sf0.01")
    scored = streams.score_bar_stream_job(spark, folder, scratch)
    valid = tables.bar_messages(spark, folder)
    from tickbar.operators.messages import valid_bars

    assert scored.count() == valid_bars(valid).count()
    assert scored.select("partition", "offset").distinct().count() == scored.count()
    again = streams.score_bar_stream_job(spark, folder, scratch)
    assert again.count() == scored.count()




def test_serving_rows_on_a_day_partitioned_store(spark, scratch):
    folder = data_dir("odd")
    migrated = jobs.migrate_prediction_docs(spark, folder, scratch)
    raw = predictions.read_predictions(spark, folder)
    for minutes in (5, 1440, None):
        a = S.serving_rows(migrated.drop("day"), minutes)
        b = S.serving_rows(spark.read.parquet(f"{scratch}/predictions"), minutes)
        c = S.serving_rows(raw, minutes)
        assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
        assert b.exceptAll(c).count() == 0 and c.count() == b.count()


def test_late_document_never_replaces_a_newer_one(spark, scratch):
    source_dir = os.path.join(scratch, "docs")
    os.makedirs(source_dir)
    out, ckpt = os.path.join(scratch, "serving"), os.path.join(scratch, "ckpt")
    source = StreamSource(path=source_dir, schema=PREDICTION_DOCS)

    def write(name, docs):
        table = pa.table({
            "_id": [d[0] for d in docs], "timestamp": [d[1] for d in docs],
            **{c: pa.array([d[2] for d in docs], pa.float64()) for c in ["open", "high", "low", "close"]},
            "volume": pa.array([100] * len(docs), pa.int64()),
            "predicted_price": pa.array([d[2] + 1 for d in docs], pa.float64()),
            "symbol": [d[3] for d in docs]})
        pq.write_table(table, os.path.join(source_dir, name))

    write("part-0.parquet", [("b" * 24, "2024-01-02 15:00:00+00:00", 2.0, "AAA"),
                             ("c" * 24, "2024-01-02T15:00:00Z", 3.0, None)])
    run(S.stream_latest_predictions(spark, source, out, ckpt))
    write("part-1.parquet", [("d" * 24, "2024-01-02 09:59:00-05:00", 9.0, "AAA"),
                             ("e" * 24, "not a time", 7.0, "AAA")])
    run(S.stream_latest_predictions(spark, source, out, ckpt))
    rows = {r.symbol: r for r in spark.read.parquet(out).collect()}
    assert rows["AAA"].close == 2.0 and rows["AAA"]._id == "b" * 24
    assert rows[None].close == 3.0
