"""The next-close model of every version of a history that is still being corrected.

A version changes few bars, so its models aren't fitted from all bars again.
Bars form runs of an hour, and these longer ones.  A run is summed up once in
each version that changes it: how many bars it has, the first close, the last
bar, and the sums over its pairs of neighbours, a bar and the next one's close.
The runs on both sides of the point where the test rows begin then give the
sums over train and test rows; only the run that holds this point is opened.
The work so follows the changed bars, not the versions times the bars.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.operators.bars import is_complete
from tickbar.operators.forecast import TEST_FRACTION, covariance_name, fit_from_stats
from tickbar.schemas import FEATURES
from tickbar.session import WorkTables

_HOUR = 3_600_000_000
# What the runs of each level span, in microseconds.  The last ones hold a symbol's whole history.
SPANS = [_HOUR, 16 * 24 * _HOUR, None]
_STILL = 2**31 - 1   # ``until`` of what no later version changes

_VALUES = [*FEATURES, "target"]
_PAIRS = [(a, b) for k, a in enumerate(_VALUES) for b in _VALUES[k:]]
_SUMS = {f"_s_{v}": f"_pair.{v}" for v in _VALUES} | {f"_s_{a}_{b}": f"_pair.{a} * _pair.{b}" for a, b in _PAIRS}


def _until(*keys: str) -> Column:
    """The last version before the next change."""
    return F.coalesce(F.lead("version").over(Window.partitionBy(*keys).orderBy("version")) - 1, F.lit(_STILL))


def _run(span: int | None) -> Column:
    """The start of the run that a part belongs to."""
    return F.lit(0).cast("long") if span is None else F.col("_at") - F.pmod("_at", F.lit(span))


def _linked(parts: DataFrame, *keys: str) -> DataFrame:
    """Add how many bars of its group are earlier than a part, and the pair of
    neighbours where it meets the part before.  Parts without bars are passed over."""
    order = Window.partitionBy(*keys).orderBy(F.col("_bars") == 0, "_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pair = F.struct(*[F.col(f"_before.{f}").alias(f) for f in FEATURES], F.col("_first").alias("target"))
    return (parts.withColumn("_earlier", F.sum("_bars").over(so_far) - F.col("_bars")).withColumn("_before", F.lag("_last").over(order))
            .withColumn("_pair", F.when(F.col("_before").isNotNull() & F.col("_first").isNotNull(), pair)))


def _sums(parts: DataFrame, meeting: str = "true", inside: str = "true", prefix: str = "") -> list[Column]:
    """Sums over the pairs where parts meet and those inside parts, and the
    least and greatest target.  Single bars have no pairs inside."""
    def both(total: str, join: str, pair: str, own: str) -> str:
        values = [f"{total}(CASE WHEN {meeting} THEN {pair} END)"]
        if own in parts.columns:
            values.append(f"{total}(CASE WHEN {inside} THEN {own} END)")
        return join.join(f"coalesce({v}, 0D)" for v in values) if total == "sum" else f"{join}({', '.join([*values, 'NULL'])})"

    return [*[F.expr(both("sum", " + ", pair, name)).alias(prefix + name) for name, pair in _SUMS.items()],
            F.expr(both("min", "least", "_pair.target", "_low")).alias(f"{prefix}_low"),
            F.expr(both("max", "greatest", "_pair.target", "_high")).alias(f"{prefix}_high")]


def _summed_up(parts: DataFrame, span: int | None) -> DataFrame:
    """The runs made up of ``parts``, one row for each version that changes them."""
    parts = parts.withColumn("_run", _run(span)).repartition("symbol", "_run")
    parts = parts.withColumn("_changes", F.collect_set("version").over(Window.partitionBy("symbol", "_run")))
    seen = F.filter("_changes", lambda v: v.between(F.col("version"), F.col("until")))
    parts = _linked(parts.withColumn("version", F.explode(seen)), "symbol", "_run", "version")
    at = F.when(F.col("_bars") > 0, F.col("_at"))
    runs = parts.groupBy("symbol", "_run", "version").agg(
        F.sum("_bars").alias("_bars"), F.min_by("_first", at).alias("_first"), F.max_by("_last", at).alias("_last"), *_sums(parts))
    return runs.withColumn("until", _until("symbol", "_run")).withColumnRenamed("_run", "_at")


def _cov(a: str, b: str) -> str:
    return f"_cov_{a}_{b}" if (a, b) in _PAIRS else f"_cov_{b}_{a}"


def _mse(weights: str, intercept: str) -> Column:
    """A model's mean squared error from the test rows' means and covariances."""
    w = {f: f"{weights}[{k}]" for k, f in enumerate(FEATURES)}
    off = f"_mean_target - {intercept}" + "".join(f" - {w[f]} * _mean_{f}" for f in FEATURES)
    spread = (_cov("target", "target") + "".join(f" - 2 * {w[f]} * {_cov(f, 'target')}" for f in FEATURES)
              + "".join(f" + {w[a]} * {w[b]} * {_cov(a, b)}" for a in FEATURES for b in FEATURES))
    return F.expr(f"pow({off}, 2) + {spread}")


def _r2(mse: str, intercept: str) -> Column:
    """1 - SSE/SST; NULL without a model or when SST is 0."""
    var = _cov("target", "target")
    # A test row with an infinite price is infinitely far off.
    error = f"CASE WHEN isnan({mse}) AND NOT isnan({intercept}) AND NOT isnan({var}) THEN double('inf') ELSE greatest({mse}, 0D) END"
    return F.expr(f"CASE WHEN {intercept} IS NOT NULL AND _test_low < _test_high THEN 1 - ({error}) / {var} END")


def versioned_models(downloads: DataFrame, tables: WorkTables, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Each symbol's model as ``train_models`` would fit it on the bars known in
    a version, for every version that changes the symbol's complete bars.

    ``downloads`` has the bars that a version brought, unique by symbol, ts and
    version; they hold until a later version brings them again.  Returns symbol,
    version, until (the last version before the next change), the columns of the
    model table, all NULL without train rows, and replaced_r2: the R2 of the
    symbol's model before on the same test rows.
    """
    of_bar = Window.partitionBy("symbol", "ts").orderBy("version")
    bars = (downloads.select("symbol", "ts", "version", F.when(is_complete(), F.struct(*[F.col(f).cast("double").alias(f) for f in FEATURES])).alias("bar"))
            .withColumn("_old", F.lag("bar").over(of_bar)).where(~F.col("bar").eqNullSafe(F.col("_old")))
            .select("symbol", F.unix_micros("ts").alias("_at"), "version", _until("symbol", "ts").alias("until"), "bar"))
    bars = tables.write(bars)
    # Values less those of the symbol's first bar are small, so their products keep their digits.
    finite = reduce(Column.__and__, [F.abs(F.col(f"bar.{f}")) < float("inf") for f in FEATURES])
    start = tables.write(bars.where(finite).groupBy("symbol").agg(*[F.min_by(f"bar.{f}", "_at").alias(f"_0_{f}") for f in FEATURES]))
    less = F.when(F.col("bar").isNotNull(), F.struct(*[(F.col(f"bar.{f}") - F.coalesce(f"_0_{f}", F.lit(0.0))).alias(f) for f in FEATURES]))
    single = (bars.join(start, "symbol", "left").withColumn("_last", less)
              .select("symbol", "_at", "version", "until", F.col("bar").isNotNull().cast("long").alias("_bars"), F.col("_last.close").alias("_first"), "_last"))
    levels = [single]
    for span in SPANS:
        levels.append(tables.write(_summed_up(levels[-1], span)))

    # The last bar has no target.  The last train row's target is the close of the first test row's bar, number _cut.
    labelled = F.col("_bars") - 1
    n_train = (labelled - F.ceil(labelled * F.lit(Decimal(str(test_fraction))))).cast("long")
    whole = levels.pop().select("symbol", "version", "until", "_bars", n_train.alias("_n"))
    cut = whole.where("_n > 0").select("symbol", "version", F.lit(0).cast("long").alias("_run"), (F.col("_n") + 1).alias("_cut"))
    found = []
    for parts, span in zip(reversed(levels), reversed(SPANS)):
        parts = parts.where("_bars > 0").withColumn("_run", _run(span)).withColumnRenamed("version", "_since")
        parts = _linked(cut.join(parts, ["symbol", "_run"]).where("version between _since and until"), "symbol", "version")
        holds = "_earlier < _cut AND _cut <= _earlier + _bars"
        sums = tables.write(parts.groupBy("symbol", "version").agg(
            F.expr(f"max(CASE WHEN {holds} THEN _at END)").alias("_run"), F.expr(f"max(CASE WHEN {holds} THEN _cut - _earlier END)").alias("_cut"),
            *_sums(parts, "_earlier < _cut", "_earlier + _bars < _cut", "_train"), *_sums(parts, "_earlier >= _cut", "_earlier >= _cut", "_test")))
        cut = sums.select("symbol", "version", "_run", "_cut")
        found.append(sums.drop("_run", "_cut"))
    sums = reduce(DataFrame.unionByName, found).groupBy("symbol", "version").agg(
        *[F.sum(side + name).alias(side + name) for side in ("_train", "_test") for name in _SUMS],
        F.min("_test_low").alias("_test_low"), F.max("_test_high").alias("_test_high"))
    sums = tables.write(whole.join(sums, ["symbol", "version"], "left").withColumn("_n_test", F.col("_bars") - 1 - F.col("_n")))

    def mean(side: str, v: str, n: str) -> Column:
        return F.col(f"{side}_s_{v}") / F.col(n)

    def cov(side: str, a: str, b: str, n: str) -> Column:
        return F.col(f"{side}_s_{a}_{b}") / F.col(n) - mean(side, a, n) * mean(side, b, n)

    stats = sums.where("_n > 0").select(
        "symbol", "version", F.col("_n").cast("double"), mean("_train", "target", "_n").alias("_mean_y"),
        *[mean("_train", f, "_n").alias(f"_mean_{f}") for f in FEATURES],
        *[cov("_train", a, b, "_n").alias(covariance_name(a, "y" if b == "target" else b)) for a, b in _PAIRS if a != "target"])
    fits = tables.write(fit_from_stats(stats, ["symbol", "version"]))
    last = Window.partitionBy("symbol").orderBy("version")
    judged = (sums.join(fits, ["symbol", "version"], "left")
              .select("symbol", "version", "until", "features", "weights", "intercept", "n_train", "_n_test", "_test_low", "_test_high",
                      F.lag("weights").over(last).alias("_weights"), F.lag("intercept").over(last).alias("_intercept"),
                      *[mean("_test", v, "_n_test").alias(f"_mean_{v}") for v in _VALUES],
                      *[cov("_test", a, b, "_n_test").alias(f"_cov_{a}_{b}") for a, b in _PAIRS]))
    # Back to the values as they are.
    moved = F.col("intercept") + F.coalesce("_0_close", F.lit(0.0))
    for k, f in enumerate(FEATURES):
        moved = moved - F.col("weights")[k] * F.coalesce(f"_0_{f}", F.lit(0.0))
    judged = judged.withColumns({"_mse": _mse("weights", "intercept"), "_old_mse": _mse("_weights", "_intercept")})
    return judged.join(start, "symbol", "left").select(
        "symbol", "version", "until", "features", "weights", moved.alias("intercept"), "n_train",
        F.when(F.col("n_train").isNotNull(), F.col("_n_test")).alias("n_test"),
        _r2("_mse", "intercept").alias("r2"), _r2("_old_mse", "_intercept").alias("replaced_r2"))
