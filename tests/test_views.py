"""Dashboard views and plan properties: trailing windows on a golden
series, frame monotonicity, roll-ups, empty stores, order independence,
and plans that keep Python out of scoring and partition every window."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_model import GOLDEN, golden_bars
from tickbar.operators import bars as B
from tickbar.operators import forecast as M
from tickbar.operators import predictions as P
from tickbar.plans import history, predictions, trades
from tickbar.schemas import FRAME_MINUTES, PREDICTION_DOCS, TIME_FRAMES

UTC = dt.timezone.utc


def golden_docs(spark, extra=()):
    """The golden bars as stored prediction documents (ids in insertion order)."""
    start = dt.datetime(2024, 1, 2, 14, 30)
    rows = [(f"{i:024x}", (start + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S+00:00"),
             *map(float, r[:4]), r[4], float(r[3]) + 0.5, "AAA") for i, r in enumerate(GOLDEN)]
    return P.read_predictions(spark.createDataFrame(rows + list(extra), PREDICTION_DOCS))


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("minutes,rows,first", [(1, 2, "14:40"), (5, 6, "14:36"), (15, 12, "14:30")])
def test_golden_trailing_windows(spark, minutes, rows, first):
    got = P.trailing_window(golden_docs(spark), minutes).collect()
    assert len(got) == rows
    assert min(r.ts for r in got).strftime("%H:%M") == first


def test_all_time_is_a_bound(spark):
    old = ("f" * 24, "2022-02-01 14:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1, 1.0, "AAA")
    docs = golden_docs(spark, [old])
    assert P.trailing_window(docs, 999999).count() == 12
    assert P.trailing_window(docs, None).count() == 13


def test_frames_are_the_sixteen_dashboard_choices():
    assert len(TIME_FRAMES) == 16 and FRAME_MINUTES[2] == 5 and FRAME_MINUTES[-1] == 999999


def test_wider_frames_hold_more(spark):
    counts = predictions.frame_row_counts(spark, data_dir("odd")).collect()
    by_symbol = {}
    for r in counts:
        by_symbol.setdefault(r.symbol, []).append((r.frame_minutes, r.documents))
    for rows in by_symbol.values():
        docs = [d for _, d in sorted(rows)]
        assert docs == sorted(docs) and len(docs) == 16


def test_golden_five_minute_rollup(spark):
    got = {r.bucket_ts.strftime("%H:%M"): (r.open, r.high, r.low, r.close, r.volume)
           for r in B.rollup_bars(golden_bars(spark), 300).collect()}
    assert got == {"14:30": (100.0, 102.25, 99.5, 101.5, 7400), "14:35": (101.5, 103.75, 100.5, 102.25, 6700),
                   "14:40": (102.5, 104.0, 101.5, 103.5, 2400)}


def test_golden_latest_insight_text(spark):
    text = P.insight_text(P.latest_per_symbol(golden_docs(spark))).first().text
    assert text == "Latest Close: 103.50 | Predicted Price: 104.0  "


def test_empty_store_gives_empty_typed_tables(spark, scratch):
    preds = predictions.read_predictions(spark, scratch)
    assert preds.count() == 0
    assert preds.columns == ["_id", "symbol", "ts", "open", "high", "low", "close", "volume", "predicted_price"]
    assert predictions.latest_insight(spark, scratch).count() == 0
    assert predictions.candlestick_series(spark, scratch).count() == 0


def test_results_ignore_input_order_and_partitioning(spark):
    bars = B.complete_bars(spark.read.parquet(f"{data_dir('odd')}/bar_history.parquet"))
    shuffled = bars.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    a = M.chronological_split(bars)
    b = M.chronological_split(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scoring_plan_has_no_python(spark):
    models = spark.createDataFrame([("AAA", [1.0, 0.0, 0.0, 0.0, 0.0], 0.5)], "symbol string, weights array<double>, intercept double")
    text = plan_text(M.score(golden_bars(spark), models))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert operator not in text


@pytest.mark.parametrize("query", [history.chronological_split, predictions.candlestick_series,
                                   predictions.prediction_error_by_symbol, predictions.adhoc_window])
def test_every_window_is_partitioned(spark, query):
    """A window's arguments are [functions], [partition keys], [order]; the
    only windows allowed without keys are those over one row per task
    partition or per result row (none in these queries)."""
    blocks = [b for b in plan_text(query(spark, data_dir("sf0.01"))).split("\n\n")
              if b.lstrip("(0123456789) ").startswith("Window")]
    assert blocks
    for block in blocks:
        args = next(line for line in block.splitlines() if line.startswith("Arguments:"))
        assert "], [], [" not in args


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(trades.block_trades(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(size), GreaterThanOrEqual(size,10000)]" in text
    assert "ReadSchema: struct<trade_id:bigint,symbol:string,ts:timestamp,price:double,size:bigint,venue:string>" in text


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_scan_bars_reads_other_formats(spark, scratch, fmt):
    from tickbar.sources.tables import FORMAT_OPTIONS

    folder = data_dir("odd")
    history_rows = spark.read.parquet(f"{folder}/bar_history.parquet")
    history_rows.write.options(**FORMAT_OPTIONS[fmt]).format(fmt).save(f"{scratch}/bar_history.{fmt}")
    got = history.scan_bars(spark, scratch, ["HQ0TX", "BA2AF"], 2, fmt=fmt)
    want = history.scan_bars(spark, folder, ["HQ0TX", "BA2AF"], 2)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_preview_with_many_copies_of_the_newest_trades(spark):
    """Copies crowd the first candidates, so the candidate set must grow."""
    from tickbar.operators.trades import latest_received
    from tickbar.schemas import TRADES

    base = dt.datetime(2025, 6, 2, 14, 0, tzinfo=UTC)
    rows = []
    for i in range(30):
        trade = (1000 + i, "AAA", base, i, 10.0 + i, 100, "X", None, base + dt.timedelta(seconds=i))
        rows += [trade] * (60 if i >= 25 else 1)
    got = latest_received(spark.createDataFrame(rows, TRADES), 20).collect()
    assert [r.trade_id for r in got] == [1029 - i for i in range(20)]
    assert [r.position for r in got] == list(range(1, 21))


def test_symbol_filter_reaches_the_scan(spark):
    text = plan_text(history.scan_bars(spark, data_dir("sf0.01"), ["HQ0TX"], 2))
    assert "PushedFilters: [In(symbol, [HQ0TX])" in text or "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,HQ0TX)" in text


def test_scan_bars_lookback_days(spark):
    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/bar_history.parquet")
    one = history.scan_bars(spark, folder, None, 1)
    latest_day = rows.groupBy("symbol").agg(F.max(F.to_date("bar_ts")).alias("d"))
    expected = rows.join(latest_day, "symbol").where(F.to_date("bar_ts") == F.col("d")).drop("d")
    assert one.exceptAll(expected).count() == 0 and expected.exceptAll(one).count() == 0
    everything = history.scan_bars(spark, folder, ["HQ0TX"], 10_000)
    assert everything.count() == rows.where("symbol = 'HQ0TX'").count()
    assert history.scan_bars(spark, folder, ["hq0tx"], 6).count() == 0


def test_window_bound_reaches_the_scan(spark, scratch):
    P.read_predictions(spark.read.schema(PREDICTION_DOCS).parquet(f"{data_dir('odd')}/prediction_docs.parquet")).write.parquet(f"{scratch}/typed")
    plan = P.trailing_window(spark.read.parquet(f"{scratch}/typed"), 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(ts,") == plan.count("PushedFilters:") > 0
