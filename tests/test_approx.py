"""Approximate answers stay inside their stated error against exact ones."""

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tickbar.operators import predictions as P
from tickbar.plans import predictions


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_percentiles_are_near_their_rank(spark, sf):
    folder = data_dir(sf)
    errs = P.prediction_errors(predictions.read_predictions(spark, folder)).where("err IS NOT NULL")
    values = defaultdict(list)
    for r in errs.select("symbol", "err").collect():
        values[r.symbol].append(abs(r.err))
    got = predictions.approx_error_percentiles(spark, folder).collect()
    assert {r.symbol for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.symbol])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, "the answer is one of the values"
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_bars_within_five_percent(spark, sf):
    folder = data_dir(sf)
    timed = predictions.read_predictions(spark, folder).where("ts IS NOT NULL")
    exact_docs = defaultdict(int)
    exact_bars = defaultdict(set)
    for r in timed.select("symbol", "ts").collect():
        day = r.ts.date()
        exact_docs[day] += 1
        exact_bars[day].add((r.symbol, r.ts))
    got = predictions.approx_distinct_bars_per_day(spark, folder).collect()
    assert {r.day for r in got} == set(exact_docs)
    for r in got:
        exact = len(exact_bars[r.day])
        assert r.documents == exact_docs[r.day]
        assert abs(r.bars - exact) <= 0.05 * exact
        assert r.bars <= r.documents
