"""Bar messages: encode then decode gives the bar back; malformed values
are rejected with a reason; the key is cleaned."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbar.functions.wire import decode_frame, encode_key, encode_value
from tickbar.plans import jobs, topic

UTC = dt.timezone.utc
GOOD = '{"timestamp":"2024-01-02 14:30:00+00:00","open":1.5,"high":2,"low":1,"close":227.16,"volume":10}'


def decode(spark, pairs):
    df = spark.createDataFrame(pairs, "key binary, value binary")
    return decode_frame(df, keep=[]).select("valid", "reason", "symbol", "ts", "open", "close", "volume").collect()


def b(s):
    return None if s is None else s.encode("utf-8")


def test_valid_message_decodes(spark):
    r = decode(spark, [(b(" aaa "), b(GOOD))])[0]
    assert r.valid and r.reason is None
    assert r.symbol == "AAA" and r.close == 227.16 and r.volume == 10
    assert r.ts == dt.datetime(2024, 1, 2, 14, 30)


def test_same_instant_in_three_spellings(spark):
    texts = ["2024-01-02 14:30:00+00:00", "2024-01-02T14:30:00Z", "2024-01-02 09:30:00-05:00"]
    rows = decode(spark, [(b("A"), b(GOOD.replace("2024-01-02 14:30:00+00:00", t))) for t in texts])
    assert {r.ts for r in rows} == {dt.datetime(2024, 1, 2, 14, 30)}
    assert all(r.valid for r in rows)


# Deliberately broken message values, made up for the test.
BAD = {
    "volume with a point": GOOD.replace('"volume":10', '"volume":10.0'),
    "price as a string": GOOD.replace('"open":1.5', '"open":"1.5"'),
    "NaN price": GOOD.replace('"open":1.5', '"open":NaN'),
    "null price": GOOD.replace('"open":1.5', '"open":null'),
    "missing field": GOOD.replace('"high":2,', ""),
    "unclosed quote": GOOD.replace('"timestamp"', '"timestamp'),
    "array wrapper": "[" + GOOD + "]",
    "unrelated object": '{"status": "heartbeat", "producer": "poller-1"}',
    "empty": "",
    "bad time": GOOD.replace("2024-01-02 14:30:00+00:00", "yesterday"),
    "time without offset": GOOD.replace("2024-01-02 14:30:00+00:00", "2024-01-02 14:30:00"),
    "infinite price": GOOD.replace('"close":227.16', '"close":1e400'),
    "volume beyond 64 bits": GOOD.replace('"volume":10', '"volume":99999999999999999999'),
    "trailing text": GOOD + " x",
}


def test_bad_values_are_rejected_with_reasons(spark):
    rows = decode(spark, [(b("AAA"), b(v)) for v in BAD.values()] + [(b("AAA"), None), (None, b(GOOD)),
                                                                      (b("  "), b(GOOD))])
    for r in rows:
        assert not r.valid and r.reason
        assert r.symbol is None and r.ts is None and r.close is None


def test_extra_field_and_large_volume_are_valid(spark):
    extra = GOOD.replace("}", ', "note": "' + "x" * 3000 + '"}')
    big = GOOD.replace('"volume":10', '"volume":3000000000')
    rows = decode(spark, [(b("AAA"), b(extra)), (b("AAA"), b(big))])
    assert all(r.valid for r in rows)
    assert rows[1].volume == 3_000_000_000


prices = st.floats(min_value=1e-4, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(prices, prices, prices, prices, st.integers(0, 2**62),
                          st.integers(0, 10**6)), min_size=1, max_size=20))
def test_encode_then_decode_round_trip(spark, bars):
    start = dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC)
    rows = [("AB" + str(i), start + dt.timedelta(seconds=s), o, h, low, c, v) for i, (o, h, low, c, v, s) in enumerate(bars)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint")
    msgs = df.select("symbol", "ts", "open", "high", "low", "close", "volume",
                     encode_key("symbol").alias("key"), encode_value().alias("value"))
    decoded = decode_frame(msgs.withColumnRenamed("symbol", "in_symbol").withColumnRenamed("ts", "in_ts")
                           .select("in_symbol", "in_ts", *[F.col(c).alias(f"in_{c}") for c in ["open", "high", "low", "close", "volume"]],
                                   "key", "value"))
    back = decoded.select(*[F.col(f"in_{c}").alias(c) for c in ["symbol", "ts", "open", "high", "low", "close", "volume"]],
                          "value", *[F.col(c).alias(f"d_{c}") for c in ["valid", "symbol", "ts", "open", "high", "low", "close", "volume"]])
    for r in back.collect():
        assert r.d_valid
        assert (r.d_symbol, r.d_ts, r.d_open, r.d_high, r.d_low, r.d_close, r.d_volume) == (
            r.symbol.upper(), r.ts, r.open, r.high, r.low, r.close, r.volume)
        assert list(json.loads(r.value)) == ["timestamp", "open", "high", "low", "close", "volume"]


def test_publish_bars_round_trips(spark, scratch):
    out = jobs.publish_bars(spark, data_dir("sf0.01"), out=scratch)
    bars = jobs.encoded_bars(spark, data_dir("sf0.01"))
    assert out.count() == bars.count()
    assert out.select("symbol", "ts").subtract(bars.select("symbol", "ts")).count() == 0
    sample = out.first()
    assert json.loads(sample.value)["timestamp"].endswith("+00:00")


def test_rejects_and_valid_cover_every_message_once(spark):
    folder = data_dir("odd")
    rejects = topic.reject_bad_messages(spark, folder)
    valid = topic.valid_topic_bars(spark, folder)
    total = spark.read.parquet(f"{folder}/bar_messages.parquet").count()
    assert rejects.count() + valid.count() == total
    assert rejects.where(F.col("reason").isNull()).count() == 0
    keys = rejects.select("partition", "offset").union(valid.select("partition", "offset"))
    assert keys.distinct().count() == total
