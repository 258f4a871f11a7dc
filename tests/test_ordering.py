"""Segmented ordering operators equal a plain whole-key window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators.adhoc import bar_windows
from tickbar.operators.ordering import global_position, lower_median, with_next, with_position

UTC = dt.timezone.utc


def random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows, seen = [], set()
    while len(rows) < n:
        key = rnd.choice(["A", "B", "C", None])
        ts = start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9))
        if (key, ts) in seen:
            continue
        seen.add((key, ts))
        rows.append((key, ts, rnd.random()))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_with_next_equals_lead(spark):
    df = frame(spark, random_rows())
    ours = with_next(df, ["k"], ["ts"], utc_date("ts"), ["v"]).select("k", "ts", "next_v")
    plain = df.select("k", "ts", F.lead("v").over(Window.partitionBy("k").orderBy("ts")).alias("next_v"))
    assert sorted(ours.collect(), key=str) == sorted(plain.collect(), key=str)


def test_with_position_equals_row_number(spark):
    df = frame(spark, random_rows(11))
    ours = with_position(df, ["k"], ["ts"], utc_date("ts")).select("k", "ts", "position")
    plain = df.select("k", "ts", F.row_number().over(Window.partitionBy("k").orderBy("ts")).cast("long").alias("position"))
    assert sorted(ours.collect(), key=str) == sorted(plain.collect(), key=str)


def test_global_position_is_a_total_order(spark):
    rows = random_rows(5) + [("D", None, 0.5), ("E", None, 0.25)]
    df = frame(spark, rows)
    got = global_position(df, [F.col("ts").asc_nulls_last(), F.col("k").asc_nulls_first()], partitions=5).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.position)
    keys = [(r.ts is None, r.ts or dt.datetime.min, r.k is not None, r.k or "") for r in ordered]
    assert keys == sorted(keys)


def test_bar_windows_reach_back_over_short_days(spark):
    """Days of one to three bars: a mean over five bars spans several of them."""
    times = [(1, 0), (2, 0), (2, 1), (3, 0), (4, 0), (4, 1), (4, 2)]
    rows = [(str(k), "A", dt.datetime(2024, 1, day, 15, minute, tzinfo=UTC), 1.0, 1.0, 1.0, float(k * k), k, 1.0)
            for k, (day, minute) in enumerate(times)]
    preds = spark.createDataFrame(rows, "_id string, symbol string, ts timestamp, open double, high double, low double, "
                                        "close double, volume long, predicted_price double")
    got = sorted(bar_windows(preds).collect(), key=lambda r: r.ts)
    assert [r.prev_close for r in got] == [None, 0, 1, 4, 9, 16, 25]
    assert [r.change for r in got] == [None, 1, 3, 5, 7, 9, 11]
    assert [r.running_volume for r in got] == [0, 1, 3, 3, 4, 9, 15]
    assert [r.ma5_close for r in got] == [0, 0.5, 5 / 3, 3.5, 6, 11, 18]


def test_lower_median_is_exact(spark):
    rng = random.Random(3)
    rows = [(key, float(rng.randrange(-5, 40))) for key in ("a", "b", None) for _ in range(rng.randrange(50, 90))] + [("one", 2.0)]
    want = {}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        want[key] = values[(len(values) - 1) // 2]
    got = lower_median(spark.createDataFrame(rows, "key string, value double"), ["key"], "value", F.floor(F.col("value") / 7))
    assert {r.key: r.median for r in got.collect()} == want
