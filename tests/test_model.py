"""The next-close model: the grouped Spark fit against NumPy least squares,
the twelve-bar golden series, and the rules of labelling and splitting."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickbar.operators import bars as B
from tickbar.operators import forecast as M
from tickbar.plans import history
from tickbar.schemas import BARS, FEATURES

UTC = dt.timezone.utc
GOLDEN = [  # symbol AAA, 2024-01-02 from 14:30, one row per minute
    (100.00, 101.00, 99.50, 100.50, 1200), (100.50, 102.00, 100.00, 101.75, 1500),
    (101.75, 102.25, 100.75, 101.00, 900), (101.00, 101.50, 99.75, 100.00, 2100),
    (100.25, 101.75, 100.00, 101.50, 1700), (101.50, 103.00, 101.25, 102.50, 1300),
    (102.25, 102.75, 101.00, 101.25, 800), (101.25, 102.50, 100.50, 102.00, 1900),
    (102.00, 103.50, 101.75, 103.25, 1100), (103.25, 103.75, 102.00, 102.25, 1600),
    (102.50, 103.25, 101.50, 103.00, 1400), (103.00, 104.00, 102.75, 103.50, 1000),
]


def golden_bars(spark, symbol="AAA", start=dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC)):
    rows = [(symbol, start + dt.timedelta(minutes=i), *map(float, r[:4]), r[4]) for i, r in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, BARS)


def test_golden_fit(spark):
    models = M.train_models(golden_bars(spark)).collect()
    assert len(models) == 1
    m = models[0]
    assert m.n_train == 8 and m.n_test == 3
    np.testing.assert_allclose(m.weights, [2.259083207, -2.554392223, -1.341193258, 2.083233747, 0.001031548],
                               atol=1e-6)
    assert m.intercept == pytest.approx(56.187920, abs=1e-5)
    assert m.r2 == pytest.approx(0.072156, abs=1e-6)


def test_golden_scores(spark):
    bars = golden_bars(spark)
    split = M.chronological_split(bars)
    fits = M.fit_from_stats(M.sufficient_stats(split.where("split = 'train'"), ["symbol"]), ["symbol"])
    test = M.score(split.where("split = 'test'"), fits).orderBy("ts").collect()
    np.testing.assert_allclose([r.predicted_price for r in test], [101.996986, 102.279484, 103.889080], atol=1e-5)
    last = M.score(B.latest_bar(bars), fits).first()
    assert last.predicted_price == pytest.approx(102.055333, abs=1e-5)


def test_label_skips_incomplete_bar(spark):
    start = dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC)
    rows = [("AAA", start + dt.timedelta(minutes=i), *map(float, r[:4]), r[4]) for i, r in enumerate(GOLDEN)]
    rows[2] = ("AAA", rows[2][1], None, *rows[2][3:])
    labelled = M.label_next_close(B.drop_incomplete(spark.createDataFrame(rows, BARS))).orderBy("ts").collect()
    assert len(labelled) == 10
    assert labelled[1].target == 100.00


def test_second_symbol_changes_nothing(spark):
    one = M.train_models(golden_bars(spark)).first()
    other = golden_bars(spark, "BBB").withColumn("close", F.col("close") * 2)
    both = M.train_models(golden_bars(spark).unionByName(other)).where("symbol = 'AAA'").first()
    np.testing.assert_allclose(both.weights, one.weights, atol=1e-9)
    assert both.r2 == pytest.approx(one.r2, abs=1e-12)


def test_split_is_chronological_and_a_fifth(spark):
    split = history.chronological_split(spark, data_dir("sf0.01"))
    per = (split.groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("t"),
                F.max(F.when(F.col("split") == "train", F.col("ts"))).alias("last_train"),
                F.min(F.when(F.col("split") == "test", F.col("ts"))).alias("first_test"))
           .collect())
    for r in per:
        assert r.t == (r.n + 4) // 5
        assert r.last_train is None or r.last_train < r.first_test


def test_fit_matches_numpy(spark):
    """Weights from grouped statistics against lstsq on the raw rows."""
    bars = B.complete_bars(spark.read.parquet(f"{data_dir('sf0.01')}/bar_history.parquet"))
    split = M.chronological_split(bars).cache()
    fits = {r.symbol: r for r in M.fit_from_stats(M.sufficient_stats(split.where("split='train'"), ["symbol"]),
                                                  ["symbol"]).collect()}
    train = split.where("split='train'").toPandas()
    assert fits
    for symbol, group in train.groupby("symbol"):
        x = np.column_stack([np.ones(len(group))] + [group[f].to_numpy(float) for f in FEATURES])
        y = group["target"].to_numpy(float)
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        ours = np.concatenate([[fits[symbol].intercept], fits[symbol].weights])
        np.testing.assert_allclose(x @ ours, x @ coef, rtol=1e-7, atol=1e-6)
    split.unpersist()


def test_rank_deficient_design_still_fits(spark):
    """A constant feature (volume) leaves the design short of full rank;
    the fit is still a least-squares solution."""
    rows = [("ZZZ", dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC) + dt.timedelta(minutes=i),
             float(i), float(i) + 1, float(i) - 1, float(i) + 0.5, 100) for i in range(20)]
    m = M.train_models(spark.createDataFrame(rows, BARS)).first()
    assert m.n_train == 15
    assert all(math.isfinite(w) for w in m.weights)
    split = M.chronological_split(spark.createDataFrame(rows, BARS))
    train = split.where("split='train'").toPandas()
    pred = m.intercept + sum(w * train[f] for w, f in zip(m.weights, FEATURES))
    np.testing.assert_allclose(pred, train["target"], atol=1e-6)


def test_symbol_with_one_bar_has_no_model(spark):
    rows = [("ONE", dt.datetime(2024, 1, 2, 14, 30, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, 1),
            ("ONE", dt.datetime(2024, 1, 2, 14, 31, tzinfo=UTC), 1.0, 1.0, 1.0, 2.0, 1)]
    assert M.train_models(spark.createDataFrame(rows, BARS)).count() == 0


def test_holdout_line(spark):
    rows = history.holdout_r2(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        expected = "R2 Score: nan" if r.r2 is None else f"R2 Score: {r.r2:.4f}"
        assert r.line == expected


def test_pooled_model_row(spark):
    r = history.fit_pooled_next_close(spark, data_dir("sf0.01")).collect()
    assert len(r) == 1 and r[0].features == FEATURES and len(r[0].weights) == 5
    split = history.chronological_split(spark, data_dir("sf0.01"))
    assert r[0].n_train == split.where("split='train'").count()
    assert r[0].n_test == split.where("split='test'").count()


def test_latest_close_forecast_uses_latest_bar(spark):
    folder = data_dir("sf0.01")
    got = {r.symbol: r for r in history.latest_close_forecast(spark, folder).collect()}
    latest = {r.symbol: r for r in history.latest_bar(spark, folder).collect()}
    assert got.keys() == latest.keys()
    for s, r in got.items():
        assert r.ts == latest[s].ts and r.close == latest[s].close


def test_model_symbols_are_the_trained_ones(spark):
    for sf in ("sf0.001", "odd"):
        fitted = {r.symbol for r in history.trained_models(spark, data_dir(sf)).collect()}
        counted = {r.symbol for r in history.model_symbols(spark, data_dir(sf)).collect()}
        assert fitted == counted


def test_split_reads_the_history_once(spark, scratch):
    """The split only reads bars that were numbered and stored before."""
    reads = []

    def write(df):
        reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        df.write.parquet(f"{scratch}/numbered")
        return spark.read.parquet(f"{scratch}/numbered")

    split = M.chronological_split(history.drop_incomplete(spark, data_dir("sf0.001")), write=write)
    assert reads == [1]
    assert "bar_history" not in "".join(split.inputFiles())
