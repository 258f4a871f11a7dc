"""Settled predictions, indicators, the hourly backtest and model versions against plain loops on made-up bars."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tickbar.operators.indicators import indicators
from tickbar.plans import jobs, outcomes, replay
from tickbar.schemas import BAR_HISTORY, PREDICTION_DOCS

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 2, 13, 30, tzinfo=UTC)


def random_bars(symbol, n, seed, gap=0.1):
    """Vendor rows over three days, each fetched in the night after."""
    rng = random.Random(seed)
    rows, price = [], 100.0
    for k in range(n):
        if rng.random() < gap:
            continue
        day, minute = divmod(k, -(-n // 3))
        ts = START + dt.timedelta(days=day, minutes=7 * minute)
        price += rng.uniform(-1, 1)
        o, c = price + rng.uniform(-0.5, 0.5), price
        rows.append((symbol, ts, o, max(o, c) + rng.random(), min(o, c) - rng.random(), c, rng.randrange(1, 5000),
                     ts.replace(hour=23, minute=0)))
    return rows


@pytest.fixture()
def folder(spark, scratch):
    """Write vendor rows to a new folder of tables."""
    made = []

    def make(rows, docs=()):
        path = f"{scratch}/in{len(made)}"
        made.append(path)
        spark.createDataFrame(rows, BAR_HISTORY).write.parquet(f"{path}/bar_history.parquet")
        spark.createDataFrame(list(docs), PREDICTION_DOCS).write.parquet(f"{path}/prediction_docs.parquet")
        return path

    return make


def test_indicators_equal_a_loop(spark):
    rng = random.Random(1)
    rows = [("A", START + dt.timedelta(hours=5 * k), 100 + rng.uniform(-5, 5)) for k in range(60)]
    rows += [("B", START + dt.timedelta(minutes=k), 7.0) for k in range(20)] + [("C", START, 1.0)]
    rows += [("A", START - dt.timedelta(1), bad) for bad in [float("nan")]] + [("A", START - dt.timedelta(2), None), ("C", START - dt.timedelta(1), math.inf)]
    want = {}
    for symbol in "ABC":
        closes = sorted((ts, c) for s, ts, c in rows if s == symbol and c is not None and math.isfinite(c))
        gains, losses = [], []
        for k, (ts, c) in enumerate(closes):
            if k == 0:
                fast = slow = c
            else:
                fast, slow = fast + 2 / 13 * (c - fast), slow + 2 / 27 * (c - slow)
                change = c - closes[k - 1][1]
                gains.append(max(change, 0))
                losses.append(max(-change, 0))
            rsi = None
            if k == 14:
                g, lo = sum(gains) / 14, sum(losses) / 14
            elif k > 14:
                g, lo = (13 * g + gains[-1]) / 14, (13 * lo + losses[-1]) / 14
            if k >= 14 and g + lo:
                rsi = 100 * g / (g + lo)
            want[symbol, ts.replace(tzinfo=None)] = (fast, slow, rsi)
    got = {(r.symbol, r.ts): (r.ema12, r.ema26, r.rsi14) for r in
           indicators(spark.createDataFrame(rows, "symbol string, ts timestamp, close double")).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert (got[key][2] is None) == (values[2] is None)
        assert [v or 0 for v in got[key]] == pytest.approx([v or 0 for v in values], rel=1e-9, abs=1e-12), key


def refit(bars, ts):
    """n_train and prediction for the bar at ``ts`` from the complete bars before its hour."""
    known = [b for b in bars if b[1] < ts.replace(minute=0)]
    x = np.array([b[2:7] for b in known], dtype=float)
    n = len(known) - 1 - math.ceil((len(known) - 1) / 5) if known else 0
    if n < 6:
        return n, None
    design = np.column_stack([np.ones(n), x[:n]])
    scale = np.abs(design).max(axis=0)
    weights = np.linalg.lstsq(design / scale, x[1:n + 1, 3], rcond=None)[0] / scale
    own = next(b for b in bars if b[1] == ts)
    return n, weights[0] + weights[1:] @ np.array(own[2:7], dtype=float)


def test_backtest_equals_a_refit_each_hour(spark, folder, scratch):
    bars = {s: random_bars(s, n, n) for s, n in (("AAA", 180), ("BBB", 30), ("CCC", 3))}
    rows = [b for own in bars.values() for b in own]
    got = {(r.symbol, r.ts.replace(tzinfo=UTC)): r for r in
           replay.backtest_hourly_retrain_job(spark, folder(rows), f"{scratch}/out").collect()}
    assert got.keys() == {(s, b[1]) for s, own in bars.items() for b in own[:-1]}
    for (symbol, ts), r in got.items():
        n, predicted = refit(bars[symbol], ts)
        assert r.n_train == max(n, 0)
        assert (r.predicted_price is None) == (predicted is None)
        assert predicted is None or r.predicted_price == pytest.approx(predicted, rel=1e-6)
    assert spark.read.parquet(f"{scratch}/out/r2").count() == 2
    late = START + dt.timedelta(days=2, hours=2)
    changed = [b if b[1] < late.replace(minute=0) else (*b[:2], *[9 * v for v in b[2:6]], *b[6:]) for b in rows]
    again = replay.backtest_hourly_retrain_job(spark, folder(changed), f"{scratch}/out")
    before = [r for r in again.collect() if r.ts.replace(tzinfo=UTC) < late.replace(minute=0)]
    assert before and all(r.predicted_price == got[r.symbol, r.ts.replace(tzinfo=UTC)].predicted_price for r in before)


def test_predictions_settle_once_their_bar_has_come(spark, folder, scratch):
    bars = random_bars("AAA", 60, 5)
    docs = [(f"{k:03d}", str(b[1] + dt.timedelta(seconds=k % 3)), *b[2:7], 100.0 + k, b[0]) for k, b in enumerate(bars)]
    docs += [("n1", None, *docs[0][2:]), ("n2", docs[0][1], *docs[0][2:8], None), ("n3", docs[0][1], *docs[0][2:7], math.nan, "AAA")]
    for known in (20, 21, len(bars)):
        got = outcomes.settle_predictions_job(spark, folder(bars[:known], docs), f"{scratch}/out").collect()
        assert len(got) == len(docs)
        for r in got:
            later = [b for b in bars[:known] if r.symbol and r.ts and b[1] > r.ts.replace(tzinfo=UTC)]
            assert r.actual_close == (later[0][5] if later else None)
            assert r.settled_ts == (later[0][1].replace(tzinfo=None) if later else None)


def test_model_versions_replay_the_downloads(spark, folder, scratch):
    rows = random_bars("AAA", 150, 7) + random_bars("BBB", 60, 8)[:25] + random_bars("CCC", 2, 9, gap=0)
    b = rows[3]
    rows.append((*b[:5], b[5] + 1, b[6], b[7] + dt.timedelta(days=1)))   # a revision of the day after
    dates = sorted({r[7].date() for r in rows})
    got = replay.model_versions(spark, folder(rows), f"{scratch}/out").collect()
    before = {}
    for version, date in enumerate(dates, 1):
        known = [r for r in rows if r[7].date() <= date]
        want = {m.symbol: m for m in jobs.train_next_close_job(spark, folder(known), f"{scratch}/m{version}").collect()}
        mine = {r.symbol: r for r in got if r.version == version}
        assert mine.keys() == want.keys()
        for symbol, r in mine.items():
            assert (r.n_train, r.n_test) == (want[symbol].n_train, want[symbol].n_test)
            assert r.r2 == pytest.approx(want[symbol].r2, rel=1e-6)
            assert r.fitted_at == max(k[7] for k in known).replace(tzinfo=None)
            assert (r.replaced_r2 is None) == (symbol not in before or r.r2 is None)
        before = want
    assert spark.read.parquet(f"{scratch}/out/version=1").count() == len([r for r in got if r.version == 1])


def fitted(bars):
    """Train rows, test rows and least-squares weights for complete bars in time order."""
    x = np.array([b[2:7] for b in bars], dtype=float).reshape(-1, 5)
    design, target = np.column_stack([np.ones(len(x)), x])[:-1], x[1:, 3]
    n = len(target) - math.ceil(len(target) / 5)
    if n < 1:
        return None
    scale = np.abs(design).max(axis=0)
    return n, design[n:], target[n:], np.linalg.lstsq(design[:n] / scale, target[:n], rcond=None)[0] / scale


def r2(model, design, target):
    return 1 - ((target - design @ model) ** 2).sum() / ((target - target.mean()) ** 2).sum()


def test_versions_equal_a_refit_when_bars_come_late_and_are_withdrawn(spark, folder, scratch):
    rng = random.Random(11)
    rows = []
    for symbol, n in (("AAA", 400), ("BBB", 60), ("CCC", 4)):
        price = 100.0
        for k in range(n):
            ts = START + dt.timedelta(minutes=k * (60 * 24 * 50 // n) + rng.randrange(9))
            # Downloads in any order: later ones bring earlier days, change bars or take them back.
            for day in sorted(rng.sample(range(60, 67), rng.choice([1, 1, 1, 2, 3]))):
                price += rng.uniform(-1, 1)
                o, c = price + rng.uniform(-0.5, 0.5), rng.choice([price] * 9 + [None, math.nan])
                rows.append((symbol, ts, o, price + 1 + rng.random(), price - 1 - rng.random(), c, rng.randrange(1, 5000), START + dt.timedelta(days=day)))
    last = START + dt.timedelta(days=67)
    rows += [(*r[:5], None, r[6], last) for r in rows if r[0] == "BBB"]   # all of them taken back
    rows = list({(r[0], r[1], r[7]): r for r in rows}.values())
    got = {(r.version, r.symbol): r for r in replay.model_versions(spark, folder(rows), f"{scratch}/out").collect()}
    want, before = {}, {}
    for version, day in enumerate(sorted({r[7] for r in rows}), 1):
        models = {}
        for symbol in ("AAA", "BBB", "CCC"):
            newest = {r[1]: r for r in sorted(rows, key=lambda r: r[7]) if r[0] == symbol and r[7] <= day}
            model = fitted([r for _, r in sorted(newest.items()) if r[5] is not None and not math.isnan(r[5])])
            if model:
                models[symbol] = model
                want[version, symbol] = (*model, before.get(symbol))
        before = models
    assert got.keys() == want.keys() and (8, "BBB") not in got and (7, "BBB") in got
    for key, (n, design, target, weights, old) in want.items():
        r = got[key]
        assert (r.n_train, r.n_test) == (n, len(target))
        if n > 6 and len(target) > 1:
            assert r.r2 == pytest.approx(r2(weights, design, target), rel=1e-6)
        if old is None or len(target) == 1:
            assert r.replaced_r2 is None
        elif old[0] > 6:
            assert r.replaced_r2 == pytest.approx(r2(old[3], design, target), rel=1e-6)


def test_a_version_costs_its_changes_not_the_history(spark, folder, scratch, monkeypatch):
    rng = random.Random(12)
    rows = []
    for day in range(30):
        for minute in range(60):
            ts = START.replace(minute=0) + dt.timedelta(days=day, minutes=minute)
            rows.append(("AAA", ts, *[100 + rng.random() for _ in range(4)], rng.randrange(1, 5000), ts.replace(hour=23, minute=0)))
    root, written, write = folder(rows), [], DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        written.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    assert replay.model_versions(spark, root, f"{scratch}/out").count() == 30
    assert sum(written) < 2 * len(rows)
