"""Backtest of the next-close model: as if it had been fitted anew every hour.

A model's training rows are always a symbol's first labelled bars, up to a
number that grows from hour to hour.  So no hour goes back to the bars before
it: each (symbol, hour) is summed up once, and running totals over the hours
give the sums up to any hour.  Only the hour in which a training set ends is
added up bar by bar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import floor_time, utc_date
from tickbar.operators.forecast import TEST_FRACTION, covariance_name, fit_from_stats, label_next_close, predict
from tickbar.operators.ordering import with_position
from tickbar.schemas import FEATURES
from tickbar.session import WorkTables

_VALUES = [*FEATURES, "target"]
_PAIRS = [(a, b) for k, a in enumerate(FEATURES) for b in _VALUES[k:]]
_SUMS = [*[f"_s_{v}" for v in _VALUES], *[f"_s_{a}_{b}" for a, b in _PAIRS]]


def _sums() -> list[Column]:
    """Sums and products, less the symbol's first bar: small numbers, so that
    their products keep their digits.  A later bar never changes them."""
    off = {v: F.col(v).cast("double") - F.col(f"_0_{'close' if v == 'target' else v}") for v in _VALUES}
    return [*[F.sum(off[v]).alias(f"_s_{v}") for v in _VALUES], *[F.sum(off[a] * off[b]).alias(f"_s_{a}_{b}") for a, b in _PAIRS]]


def hourly_retrained(bars: DataFrame, tables: WorkTables, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Each labelled bar with the prediction of the model that was current.

    The model of a UTC hour is fitted as ``train_models`` would on the symbol's
    bars before that hour.  Returns symbol, ts, target, n_train (0: no model
    yet) and predicted_price, NULL where the training rows don't determine a
    model.  ``bars`` are complete and unique by symbol and ts.
    """
    rows = with_position(label_next_close(bars), ["symbol"], ["ts"], utc_date("ts")).withColumn("hour", floor_time("ts", 3600))
    rows = tables.write(rows)
    start = rows.where("position = 1").select("symbol", *[F.col(f).cast("double").alias(f"_0_{f}") for f in FEATURES])
    by_hour = rows.join(start, "symbol").groupBy("symbol", "hour").agg(F.count("*").alias("_bars"), *_sums())
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = tables.write(by_hour.select("symbol", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_bars", *_SUMS)]))
    # The last bar before an hour has no label yet.
    known = F.col("_bars") - 1
    sizes = hours.select("symbol", F.col("hour").alias("_of"), (known - F.ceil(known * F.lit(Decimal(str(test_fraction))))).alias("n_train"))
    ends = rows.select("symbol", F.col("position").alias("n_train"), "hour").join(sizes.where("n_train > 0"), ["symbol", "n_train"])
    last_hour = (rows.join(ends, ["symbol", "hour"]).where(F.col("position") <= F.col("n_train"))
                 .join(start, "symbol").groupBy("symbol", "_of", "hour", "n_train").agg(*_sums()))
    total = last_hour.alias("l").join(hours.alias("h"), ["symbol", "hour"]).join(start, "symbol").select(
        "symbol", "_of", F.col("n_train").cast("double").alias("_n"), *[F.col(f"_0_{f}") for f in FEATURES],
        *[(F.col(f"l.{c}") + F.col(f"h.{c}")).alias(c) for c in _SUMS])

    def mean(v: str) -> Column:
        return F.col(f"_s_{v}") / F.col("_n")

    stats = total.select(
        "symbol", F.col("_of").alias("hour"), "_n", (mean("target") + F.col("_0_close")).alias("_mean_y"),
        *[(mean(f) + F.col(f"_0_{f}")).alias(f"_mean_{f}") for f in FEATURES],
        *[(F.col(f"_s_{a}_{b}") / F.col("_n") - mean(a) * mean(b)).alias(covariance_name(a, "y" if b == "target" else b)) for a, b in _PAIRS])
    models = tables.write(fit_from_stats(stats, ["symbol", "hour"], with_rank=True))
    usable = (F.col("rank") == len(FEATURES)) & (F.col("n_train") > len(FEATURES))
    return rows.join(models, ["symbol", "hour"], "left").select(
        "symbol", "ts", "target", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.when(usable, predict()).alias("predicted_price"))
