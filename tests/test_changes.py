"""What happens over time: late rows, revised and empty input, new documents."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tickbar.functions.wire import decode_frame
from tickbar.operators import adhoc as AH
from tickbar.operators import forecast as M
from tickbar.operators.bars import bar_gaps
from tickbar.operators.predictions import read_predictions
from tickbar.operators.trades import trades_to_bars
from tickbar.plans import jobs
from tickbar.schemas import BAR_HISTORY, PREDICTION_DOCS, TRADES
from tickbar.sources import sinks
from tickbar.streaming import jobs as S
from tickbar.streaming.sources import StreamSource


def at(day, hour, minute, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=dt.timezone.utc)


def add_file(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


GOOD = '{"timestamp":"2024-01-02 14:30:00+00:00","open":1.5,"high":2,"low":1,"close":2,"volume":10}'


@pytest.mark.parametrize("value, valid", [
    (GOOD.replace('"', "'"), False), (GOOD + GOOD, False), (GOOD + "}", False), (GOOD + " x}", False),
    (GOOD[:-1] + ',"extra":NaN}', False), (GOOD + "\n", True), ("\t" + GOOD, True), (GOOD[:-1] + ',"extra":[1]}', True)])
def test_only_one_standard_json_object_is_valid(spark, value, valid):
    df = spark.createDataFrame([(b"A", value.encode())], "key binary, value binary")
    assert decode_frame(df).first()["valid"] is valid


def test_a_trade_days_late_updates_its_minute(spark, scratch):
    def trade(i, ts, price):
        return (i, "AAA", ts, i, price, 10, "V", None, at(9, 0, 0))

    folder, out, ckpt = (os.path.join(scratch, n) for n in ("trades", "bars", "ckpt"))
    source = StreamSource(path=folder, schema=TRADES)
    late = trade(3, at(2, 14, 30, 5), 9.0)
    for rows in ([trade(1, at(2, 14, 30), 1.0), trade(2, at(5, 14, 30), 2.0)], [late], [late, trade(4, at(6, 15, 0), 3.0)]):
        add_file(spark, folder, rows, TRADES)
        finish(S.stream_minute_bars(spark, source, out, ckpt))
    want = trades_to_bars(spark.read.schema(TRADES).parquet(folder)).collect()
    got = spark.read.parquet(out).select("symbol", "bar_ts", "open", "high", "low", "close", "volume", "trades").collect()
    assert sorted(got) == sorted(want) and len(got) == 3


def test_latest_bar_is_sent_again_only_when_it_differs(spark, scratch):
    folder, out, ckpt = (os.path.join(scratch, n) for n in ("history", "out", "ckpt"))

    def bar(ts, close, fetched):
        return ("AAA", ts, close, close, close, close, 5, at(3, fetched, 0))

    sent = []
    for k, row in enumerate([bar(at(2, 14, 30), 1.0, 0), bar(at(2, 14, 31), 2.0, 1), bar(at(2, 14, 29), 9.0, 2),
                             bar(at(2, 14, 31), 2.0, 3), bar(at(2, 14, 31), 2.5, 4), bar(at(2, 14, 31), None, 5)]):
        add_file(spark, folder, [row], BAR_HISTORY)
        finish(S.publish_latest_bars(spark, StreamSource(path=folder, schema=BAR_HISTORY), out, ckpt, trigger=None))
        sent.append([json.loads(r.value)["close"] for r in spark.read.parquet(out).where(F.col("batch_id") == k).collect()])
    assert sent == [[1.0], [2.0], [], [], [2.5], [1.0]]


def test_a_withdrawn_bar_gives_way_to_the_one_before_however_old(spark, scratch):
    folder, out, ckpt = (os.path.join(scratch, n) for n in ("history", "out", "ckpt"))

    def bar(symbol, day, close, fetched):
        return (symbol, at(day, 15, 0), close, close, close, close, 5, at(31, fetched, 0))

    def publish(k, *rows):
        add_file(spark, folder, rows, BAR_HISTORY)
        finish(S.publish_latest_bars(spark, StreamSource(path=folder, schema=BAR_HISTORY), out, ckpt, trigger=None))
        sent = spark.read.parquet(out).where(F.col("batch_id") == k).collect()
        return {r.key.decode(): r.value and json.loads(r.value)["close"] for r in sent}

    assert publish(0, bar("AAA", 2, 1.0, 0), bar("BBB", 19, 2.0, 0), bar("CCC", 20, 3.0, 0)) == {"AAA": 1.0, "BBB": 2.0, "CCC": 3.0}
    assert publish(1, *[bar(s, 20, 4.0, 1) for s in ("AAA", "BBB", "CCC")]) == {"AAA": 4.0, "BBB": 4.0, "CCC": 4.0}
    assert publish(2, *[bar(s, 20, None, 2) for s in ("AAA", "BBB", "CCC")]) == {"AAA": 1.0, "BBB": 2.0, "CCC": None}
    assert publish(3, bar("AAA", 1, 9.0, 3), bar("CCC", 1, 5.0, 3)) == {"CCC": 5.0}


def test_latest_bars_read_only_the_days_of_a_batch(spark, scratch):
    folder, out, ckpt = (os.path.join(scratch, n) for n in ("history", "out", "ckpt"))
    for k, day in enumerate([2, 3, 4]):
        add_file(spark, folder, [("AAA", at(day, 15, 0), 1.0, 1.0, 1.0, 1.0, k, at(9, 0, 0))], BAR_HISTORY)
        finish(S.publish_latest_bars(spark, StreamSource(path=folder, schema=BAR_HISTORY), out, ckpt, trigger=None))
        if k == 0:
            # Made up for the test: a newer bar in the folder of an old day, found only by reading that day.
            decoy = spark.read.parquet(f"{out}_bars").withColumn("bar_ts", F.lit(at(30, 0, 0)))
            decoy.drop("day").write.mode("append").parquet(f"{out}_bars/day=2024-01-02")
    assert [json.loads(r.value)["volume"] for r in spark.read.parquet(out).orderBy("batch_id").collect()] == [0, 1, 2]


def doc(key, ts, close=1.0):
    return (key, ts, close, close, close, close, 5, close, "AAA")


DOC = "_id string, timestamp string, open double, high double, low double, close double, volume long, predicted_price double, symbol string"


def test_dashboard_windows_move_with_new_documents(spark, scratch):
    """Documents come in any order, repeated, late and without a time; every
    refresh equals the table built from all documents so far."""
    stored = [[doc("a", "2024-01-02 14:30:00+00:00"), doc("b", "2024-01-02 14:33:00Z", 2.0), doc("n", None)],
              [doc("c", "2024-01-02 14:36:00Z", 3.0), doc("b", "2024-01-02 14:33:00Z", 2.0), doc("d", "2024-01-02 14:29:00Z")],
              [doc("e", "2024-01-02 14:31:00Z", 5.0), doc("f", "junk")],
              [doc("g", "2024-01-02 14:39:00Z", 6.0), doc("h", "2024-01-02 14:39:00Z", 7.0)]]
    for minutes in (5, None):
        folder, out, ckpt = (os.path.join(scratch, f"{n}-{minutes}") for n in ("docs", "serving", "ckpt"))
        for rows in stored:
            add_file(spark, folder, rows, DOC)
            finish(S.refresh_dashboard(spark, StreamSource(path=folder, schema=PREDICTION_DOCS), out, ckpt, minutes, trigger=None))
            want = S.serving_rows(read_predictions(spark.read.schema(PREDICTION_DOCS).parquet(folder)), minutes)
            assert sorted(sinks.read_current(spark, out).collect()) == sorted(want.collect())


def test_a_replayed_dashboard_refresh_adds_nothing(spark, scratch):
    folder, out, ckpt = (os.path.join(scratch, n) for n in ("docs", "serving", "ckpt"))
    source = StreamSource(path=folder, schema=PREDICTION_DOCS)
    for k in range(2):
        add_file(spark, folder, [doc(f"{k}", f"2024-01-02 14:3{k}:00Z")], DOC)
        finish(S.refresh_dashboard(spark, source, out, ckpt, trigger=None))
    # As after a crash between the write and the commit.
    os.remove(f"{ckpt}/commits/1")
    os.remove(f"{ckpt}/commits/.1.crc")
    finish(S.refresh_dashboard(spark, source, out, ckpt, trigger=None))
    assert sorted(r["_id"] for r in sinks.read_current(spark, out).collect()) == ["0", "1"]


def test_migration_moves_changed_documents(spark, scratch):
    def migrate(name, rows):
        root = os.path.join(scratch, name)
        spark.createDataFrame(rows, DOC).write.parquet(f"{root}/prediction_docs.parquet")
        return sorted((r["_id"], r["day"].day) for r in jobs.migrate_prediction_docs(spark, root, f"{scratch}/out").collect())

    assert migrate("none", []) == []
    assert migrate("one", [doc("a", "2024-01-02 14:30:00+00:00"), doc("b", "junk"), doc("c", "2024-01-04 14:30:00Z")]) == [("a", 2), ("c", 4)]
    assert migrate("two", [doc("a", "2024-01-03 14:30:00+00:00"), doc("b", "2024-01-02 14:30:00Z")]) == [("a", 3), ("b", 2), ("c", 4)]
    assert sinks.read_if_exists(spark, f"{scratch}/out/rejects") is None  # no rows, so no files


def test_answers_keep_their_order(spark):
    rows = spark.range(1000).repartition(7).orderBy(F.desc("id"))
    assert [r.id for r in AH.with_outcome(rows).collect()] == list(range(999, -1, -1))


def test_pooled_fit_without_training_rows(spark):
    split = spark.createDataFrame([], "symbol string, ts timestamp, open double, high double, low double, close double, "
                                      "volume long, target double, split string")
    assert M.pooled_model(split).count() == 0


def test_gaps_and_rollups(spark):
    history = [("AAA", at(2, 13, 31), 1.0, 1.0, 1.0, 1.0, 5, at(3, 0, 0)), ("AAA", at(2, 13, 33), 1.0, 1.0, 1.0, 1.0, 5, at(3, 0, 0)),
               ("BBB", at(3, 13, 30), None, 1.0, 1.0, 1.0, 5, at(4, 0, 0))]
    got = {(r.symbol, r.day.day): r for r in bar_gaps(spark.createDataFrame(history, BAR_HISTORY)).collect()}
    assert {k: (r.bars, r.before_first, r.missing) for k, r in got.items()} == {
        ("AAA", 2): (2, 1, 387), ("AAA", 3): (0, 0, 390), ("BBB", 2): (0, 390, 0), ("BBB", 3): (0, 390, 0)}
    assert got["AAA", 2].missing_minutes[0] == dt.datetime(2024, 1, 2, 13, 32)
    docs = [doc("1", "2024-01-31 23:30:00Z", 1.0), doc("2", "2024-02-01 00:10:00Z", 2.0), doc("3", "2024-02-01 00:10:00Z", 3.0)]
    rolled = AH.rollup_by_unit(read_predictions(spark.createDataFrame(docs, DOC))).collect()
    assert sorted((r.unit, str(r.period_start), r.open, r.close, r.bars) for r in rolled) == [
        ("day", "2024-01-31 00:00:00", 1.0, 1.0, 1), ("day", "2024-02-01 00:00:00", 3.0, 3.0, 1),
        ("hour", "2024-01-31 23:00:00", 1.0, 1.0, 1), ("hour", "2024-02-01 00:00:00", 3.0, 3.0, 1),
        ("month", "2024-01-01 00:00:00", 1.0, 1.0, 1), ("month", "2024-02-01 00:00:00", 3.0, 3.0, 1),
        ("week", "2024-01-29 00:00:00", 1.0, 3.0, 2)]
