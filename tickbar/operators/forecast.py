"""The next-close model: labels, chronological split, a least-squares fit
per symbol (or pooled), scoring and hold-out R².

The fit never moves bars to the driver or into one task per symbol: one
grouped aggregate reduces each symbol's training rows to its sufficient
statistics (means and population co-moments, combined map-side), and the
5×5 normal equations of each symbol are then solved with column
expressions over that one row.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators.ordering import null_safe_join, with_next
from tickbar.schemas import FEATURES
from tickbar.session import WorkTables, materialize

TEST_FRACTION = 0.2


def label_next_close(bars: DataFrame) -> DataFrame:
    """Each bar with the close of its symbol's next bar as ``target``; the
    last bar of a symbol has none and is left out.  Gaps, nights and
    weekends are crossed: the next bar is the next row, not the next minute."""
    labelled = with_next(bars.select("symbol", "ts", *FEATURES), ["symbol"], ["ts"], utc_date("ts"),
                         ["close"], prefix="_next_")
    return (labelled.where(F.col("_next_close").isNotNull())
            .select("symbol", "ts", *FEATURES, F.col("_next_close").alias("target")))


def chronological_split(bars: DataFrame, test_fraction: float = TEST_FRACTION,
                        write: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Complete bars labelled as by ``label_next_close``, with ``split``: per
    symbol the last ceil(f·n) labelled bars by time are 'test'.

    Bars are numbered within their (symbol, day) and stored with ``write``, so
    the history is read and cleaned once.  One row per symbol and day then
    says how many bars came before and which close comes next.
    """
    in_day = Window.partitionBy("symbol", "_day").orderBy("ts")
    numbered = write(bars.select("symbol", "ts", *FEATURES, utc_date("ts").alias("_day"))
                     .withColumn("_at", F.row_number().over(in_day))
                     .withColumn("_next", F.lead("close").over(in_day)))
    days = numbered.groupBy("symbol", "_day").agg(
        F.count("*").alias("_bars"), F.max(F.when(F.col("_at") == 1, F.col("close"))).alias("_first"))
    by_day = Window.partitionBy("symbol").orderBy("_day")
    days = days.select(
        "symbol", "_day", "_bars", F.lead("_first").over(by_day).alias("_next_first"),
        (F.sum("_bars").over(by_day) - F.col("_bars")).alias("_before"),
        (F.sum("_bars").over(Window.partitionBy("symbol")) - 1).alias("_n"))
    position = F.col("_before") + F.col("_at")
    # Exact decimal arithmetic, so that the product has no rounding error to round up.
    n_test = F.ceil(F.col("_n") * F.lit(Decimal(str(test_fraction))))
    return (numbered.join(days, ["symbol", "_day"]).where(position <= F.col("_n"))
            .select("symbol", "ts", *FEATURES,
                    F.when(F.col("_at") < F.col("_bars"), F.col("_next")).otherwise(F.col("_next_first")).alias("target"),
                    F.when(position > F.col("_n") - n_test, "test").otherwise("train").alias("split")))


def labelled_split(bars: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Labelled bars with their split, written once to the shared work
    folder: the fit, the scoring and the evaluation all read it, so it is
    computed once and its lineage is cut."""
    with WorkTables(bars.sparkSession, "numbered_bars") as tables:
        return materialize(chronological_split(bars, test_fraction, tables.write), "labelled_split")


def covariance_name(a: str, b: str) -> str:
    """The statistics column for two features, or a feature and the target (``y``)."""
    return f"_cov_{a}_{b}"


def sufficient_stats(rows: DataFrame, keys: list[str], target: str = "target") -> DataFrame:
    """Per key: n, means, and population co-moments of features and target."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_mean_y")]
    for f in FEATURES:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"_mean_{f}"))
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(covariance_name(a, b)))
        aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(target)).alias(covariance_name(a, "y")))
    if keys:
        return rows.groupBy(*keys).agg(*aggs)
    return rows.agg(*aggs)


# Relative pivot below which a feature adds nothing the earlier ones do not
# already explain (its share of unexplained variance, on the unit-variance
# scale); such a feature gets weight 0, which still solves the normal
# equations.
PIVOT_TOLERANCE = 1e-12


def fit_from_stats(stats: DataFrame, keys: list[str], with_rank: bool = False) -> DataFrame:
    """Least-squares weights and intercept from one row of statistics per
    model, solved with SQL expressions (no Python on executors).

    Features are scaled to unit variance (prices and volumes differ by
    orders of magnitude), the scaled covariance C is factored as L·D·Lᵀ and
    C·v = b is solved by substitution.  A pivot of D that is (nearly) zero
    marks a feature that is constant or a combination of earlier ones; its
    weight is set to 0, so rank-deficient designs still get a least-squares
    solution.  Each pivot step is one projection, so expressions stay small;
    they are written as SQL text, one call per projection.  ``with_rank`` adds
    ``rank``, the number of features that aren't such combinations.
    """
    k = len(FEATURES)
    key_sql = [f"`{c}`" for c in keys]

    def cov(i: int, j: int) -> str:
        a, b = (FEATURES[i], FEATURES[j]) if i <= j else (FEATURES[j], FEATURES[i])
        return f"coalesce({covariance_name(a, b)}, 0D)"

    means = ["_n", "_mean_y", *[f"_mean_{f}" for f in FEATURES]]
    first = [*key_sql, *means,
             *[f"{cov(i, j)} AS _c{i}{j}" for i in range(k) for j in range(k)],
             *[f"coalesce({covariance_name(f, 'y')}, 0D) AS _b{i}" for i, f in enumerate(FEATURES)],
             *[f"CASE WHEN {cov(i, i)} > 0 THEN sqrt({cov(i, i)}) ELSE 1D END AS _s{i}" for i in range(k)]]
    df = stats.selectExpr(*first)
    scales = [f"_s{i}" for i in range(k)]
    df = df.selectExpr(*key_sql, *means, *scales,
                       *[f"_c{i}{j} / (_s{i} * _s{j}) AS _r{i}{j}" for i in range(k) for j in range(k)],
                       *[f"_b{i} / _s{i} AS _q{i}" for i in range(k)])
    carried = [*key_sql, *means, *scales, *[f"_q{i}" for i in range(k)],
               *[f"_r{i}{j}" for i in range(k) for j in range(k)]]
    done: list[str] = []
    for col in range(k):
        # Pivot D[col], column col of L and z[col] of L·z = q, from earlier columns.
        d = f"_r{col}{col}" + "".join(f" - _l{col}{m} * _l{col}{m} * _d{m}" for m in range(col))
        ok = f"({d}) > {PIVOT_TOLERANCE!r}D"
        new_cols = [f"CASE WHEN {ok} THEN {d} ELSE 0D END AS _d{col}"]
        for i in range(col + 1, k):
            num = f"_r{i}{col}" + "".join(f" - _l{i}{m} * _l{col}{m} * _d{m}" for m in range(col))
            new_cols.append(f"CASE WHEN {ok} THEN ({num}) / ({d}) ELSE 0D END AS _l{i}{col}")
        z = f"_q{col}" + "".join(f" - _l{col}{m} * _z{m}" for m in range(col))
        new_cols.append(f"{z} AS _z{col}")
        df = df.selectExpr(*carried, *done, *new_cols)
        done += [f"_d{col}", *[f"_l{i}{col}" for i in range(col + 1, k)], f"_z{col}"]
    # y = z / D (0 where the pivot is 0), then back substitution Lᵀ·v = y.
    df = df.selectExpr(*key_sql, *means, *scales, *done,
                       *[f"CASE WHEN _d{i} > 0 THEN _z{i} / _d{i} ELSE 0D END AS _y{i}" for i in range(k)])
    for i in reversed(range(k)):
        v = f"_y{i}" + "".join(f" - _l{m}{i} * _v{m}" for m in range(i + 1, k))
        df = df.selectExpr("*", f"{v} AS _v{i}")
    weights = [f"_v{i} / _s{i}" for i in range(k)]
    intercept = "_mean_y" + "".join(f" - ({w}) * _mean_{f}" for w, f in zip(weights, FEATURES))
    feature_list = ", ".join(f"'{f}'" for f in FEATURES)
    return df.selectExpr(*key_sql, f"array({feature_list}) AS features", f"array({', '.join(weights)}) AS weights",
                         f"{intercept} AS intercept", "CAST(_n AS BIGINT) AS n_train",
                         *([" + ".join(f"int(_d{i} > 0)" for i in range(k)) + " AS rank"] if with_rank else []))


def predict(weights: Column | str = "weights", intercept: Column | str = "intercept") -> Column:
    """intercept + Σ weightᵢ·featureᵢ as a plain column expression (no UDF)."""
    w = F.col(weights) if isinstance(weights, str) else weights
    b = F.col(intercept) if isinstance(intercept, str) else intercept
    total = b
    for i, f in enumerate(FEATURES):
        total = total + w.getItem(i) * F.col(f).cast("double")
    return total


def score(rows: DataFrame, models: DataFrame, name: str = "predicted_price",
          symbols_present: bool = False) -> DataFrame:
    """Left-join each row to its symbol's model and add the prediction;
    NULL for symbols without a model.  The model table has one row per
    symbol; AQE turns the join into a broadcast when its measured size is
    under the broadcast threshold and keeps a shuffle join otherwise.

    With ``symbols_present`` (no row has a NULL symbol) the join is a plain
    equi-join on ``symbol``, so a model table already hash-partitioned by
    symbol is joined without shuffling it again.
    """
    m = models.select("symbol", F.col("weights").alias("_w"), F.col("intercept").alias("_b"))
    if symbols_present:
        joined = rows.join(m, "symbol", "left")
    else:
        joined = null_safe_join(rows, m, ["symbol"], "left")
    return joined.withColumn(name, predict("_w", "_b")).drop("_w", "_b")


def r2_from(target: str = "target", predicted: str = "predicted_price") -> Column:
    """1 - SSE/SST as an aggregate; NULL when SST is 0 or there are no rows."""
    mse = F.avg(F.pow(F.col(target) - F.col(predicted), 2))
    var = F.var_pop(target)
    return F.when(var > 0, 1 - mse / var)


def train_models(bars: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """One model row per symbol with train rows: features, weights,
    intercept, n_train, n_test and hold-out r2."""
    return models_from_split(labelled_split(bars, test_fraction))


def models_from_split(split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    # One row per symbol, read twice below: materialise it once.
    fits = materialize(fit_from_stats(sufficient_stats(train, ["symbol"]), ["symbol"]), "fits")
    evaluation = (score(test, fits).groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("n_test"), r2_from().alias("r2")))
    models = null_safe_join(fits, evaluation, ["symbol"], "left")
    return models.select("symbol", "features", "weights", "intercept", "n_train",
                         F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "r2")


def pooled_model(split: DataFrame) -> DataFrame:
    """One model over every symbol's train rows; r2 over all test rows.

    The fit is one row of five weights; it is read back to the driver (a
    fixed, tiny size) and applied to the test rows as literals.
    """
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    fitted = fit_from_stats(sufficient_stats(train, []), []).first()
    spark = split.sparkSession
    if fitted is None or fitted["weights"] is None or fitted["intercept"] is None:
        schema = "features array<string>, weights array<double>, intercept double, n_train bigint, n_test bigint, r2 double"
        return spark.createDataFrame([], schema)
    w = F.array(*[F.lit(float(x)) for x in fitted["weights"]])
    scored = test.withColumn("predicted_price", predict(w, F.lit(float(fitted["intercept"]))))
    evaluation = scored.agg(F.count(F.lit(1)).alias("n_test"), r2_from().alias("r2"))
    return evaluation.select(
        F.array(*[F.lit(f) for f in FEATURES]).alias("features"),
        w.alias("weights"),
        F.lit(float(fitted["intercept"])).alias("intercept"),
        F.lit(int(fitted["n_train"])).cast("long").alias("n_train"),
        "n_test", "r2")
