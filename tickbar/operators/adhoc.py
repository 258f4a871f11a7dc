"""Ad-hoc questions about stored predictions, as DataFrame operators.

Each function answers one kind of question a user asks of the prediction
store (filter, derive, summarise, group, roll up, count, rank, window).
``run_stages`` runs a caller's own multi-step query and ``scalar_answer``
turns any result into one value, telling "no rows" apart from NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date, utc_hour
from tickbar.operators.predictions import bars_from_predictions, timed
from tickbar.session import materialize


def _number(c: str) -> Column:
    """The column with NaN read as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def far_from_close(preds: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Predictions more than ``threshold`` (relative) away from the bar's close."""
    p, c = F.col("predicted_price"), F.col("close")
    cond = _usable("predicted_price") & _usable("close") & (c != 0) & (F.abs(p - c) > F.lit(threshold) * F.abs(c))
    return preds.where(cond).select("_id", "symbol", "ts", "close", "predicted_price",
                                    (F.lit(100.0) * (p - c) / c).alias("gap_pct"))


def derived(preds: DataFrame) -> DataFrame:
    """Gap, bar range, direction and UTC date parts per timed document."""
    o, c = F.col("open"), F.col("close")
    direction = (F.when(~(_usable("open") & _usable("close")), F.lit(None).cast("string"))
                 .when(c > o, "up").when(c < o, "down").otherwise("flat"))
    return timed(preds).select("_id", "symbol", "ts", utc_date("ts").alias("day"), utc_hour("ts").alias("hour"),
                               (F.col("predicted_price") - c).alias("gap"),
                               (F.col("high") - F.col("low")).alias("bar_range"),
                               direction.alias("direction"))


def summary(preds: DataFrame) -> DataFrame:
    """One row over the whole store; NaN prices are treated as missing."""
    return preds.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("ts").alias("with_time"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("volume").cast("long").alias("total_volume"),
        F.avg(_number("close")).alias("avg_close"),
        F.min(_number("close")).alias("min_close"),
        F.max(_number("close")).alias("max_close"),
        F.stddev_samp(_number("close")).alias("stddev_close"),
        F.avg(_number("predicted_price")).alias("avg_predicted"))


def per_symbol(preds: DataFrame, min_documents: int = 10) -> DataFrame:
    """Per symbol with at least ``min_documents`` timed documents: count,
    mean close, extremes and first/last close by (ts, _id)."""
    order = F.struct("ts", "_id")
    return (timed(preds).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.avg(_number("close")).alias("avg_close"),
                 F.min(_number("low")).alias("min_low"),
                 F.max(_number("high")).alias("max_high"),
                 F.min_by("close", order).alias("first_close"),
                 F.max_by("close", order).alias("last_close"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("documents") >= min_documents))


def daily_bars(preds: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol from the latest stored copy of each bar time."""
    bars = bars_from_predictions(preds).withColumn("day", utc_date("ts"))
    return (bars.groupBy("symbol", "day")
            .agg(F.min_by("open", "ts").alias("open"),
                 F.max(_number("high")).alias("high"),
                 F.min(_number("low")).alias("low"),
                 F.max_by("close", "ts").alias("close"),
                 F.sum("volume").cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def per_symbol_hour(preds: DataFrame) -> DataFrame:
    """Documents and distinct bar times per symbol and UTC hour, as two
    nested hash aggregates (no COUNT DISTINCT expansion)."""
    per_time = (timed(preds).withColumn("hour", utc_hour("ts"))
                .groupBy("symbol", "hour", "ts").agg(F.count(F.lit(1)).alias("_docs")))
    return (per_time.groupBy("symbol", "hour")
            .agg(F.sum("_docs").cast("long").alias("documents"), F.count(F.lit(1)).alias("bars")))


def gap_histogram(preds: DataFrame, per_unit: int = 1000, low: int = -10, high: int = 9) -> DataFrame:
    """Counts of r = (prediction - close) / close in buckets of 1/``per_unit``
    (b = floor(per_unit * r)); buckets below ``low`` and above ``high`` fold
    into two open-ended tails."""
    p, c = F.col("predicted_price"), F.col("close")
    rows = preds.where(_usable("predicted_price") & _usable("close") & (c != 0))
    scaled = F.lit(float(per_unit)) * ((p - c) / c)
    b = F.floor(F.least(F.greatest(scaled, F.lit(float(low - 1))), F.lit(float(high + 1)))).cast("int")
    counted = rows.select(b.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("documents"))
    return counted.select(
        "bucket",
        F.when(F.col("bucket") >= low, F.col("bucket") / F.lit(float(per_unit))).alias("lower"),
        F.when(F.col("bucket") <= high, (F.col("bucket") + 1) / F.lit(float(per_unit))).alias("upper"),
        "documents")


def top_by_volume(preds: DataFrame, k: int = 10, skip: int = 0) -> DataFrame:
    """The k documents with the largest volume after skipping ``skip``;
    ties by _id.  Plans as a bounded top-k per task (TakeOrderedAndProject)."""
    order = [F.col("volume").desc(), F.col("_id").asc()]
    top = preds.where(F.col("volume").isNotNull()).orderBy(*order).offset(skip).limit(k)
    # At most k rows remain: one ordered task numbers them.
    pos = (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("int")
    return top.select(pos.alias("position"), "_id", "symbol", "ts", "volume", "close")


def bar_windows(preds: DataFrame, ma_rows: int = 5) -> DataFrame:
    """Per symbol and bar: previous close, change, running volume within the
    UTC day and the mean close over this bar and the ``ma_rows - 1`` before.

    Windows run within a symbol's UTC day.  The last bars before a day are
    added to it as context rows, so the values at its start are right and no
    task holds a symbol's whole history.
    """
    bars = materialize(bars_from_predictions(preds).select("symbol", "ts", "close", "volume", utc_date("ts").alias("_day")), "bars")
    reach = max(ma_rows - 1, 1)
    latest = Window.partitionBy("symbol", "_day").orderBy(F.col("ts").desc())
    tails = (bars.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= reach)
             .groupBy("symbol", "_day").agg(F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("_tail")))
    # Every day has a bar, so as many days hold enough of them.
    days_before = Window.partitionBy("symbol").orderBy("_day").rowsBetween(-reach, -1)
    context = (tails.withColumn("_tail", F.flatten(F.collect_list("_tail").over(days_before)))
               .select("symbol", "_day", F.explode(F.expr(f"slice(_tail, greatest(size(_tail) - {reach - 1}, 1), {reach})")).alias("_bar"))
               .select("symbol", "_bar.ts", "_bar.close", F.lit(None).cast("long").alias("volume"), "_day", F.lit(True).alias("_context")))
    by_day = Window.partitionBy("symbol", "_day").orderBy("ts")
    prev = F.lag("close").over(by_day)
    return bars.withColumn("_context", F.lit(False)).unionByName(context).select(
        "symbol", "ts", "close",
        prev.alias("prev_close"),
        (F.col("close") - prev).alias("change"),
        F.sum("volume").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_volume"),
        F.avg(_number("close")).over(by_day.rowsBetween(-(ma_rows - 1), 0)).alias("ma5_close"),
        "_context").where(~F.col("_context")).drop("_context")


Stage = Callable[[DataFrame], DataFrame]


def run_stages(source: DataFrame, stages: Sequence[Stage]) -> DataFrame:
    """Apply a caller's stages in order; each is a DataFrame -> DataFrame
    function, so the whole query is one lazy plan Catalyst optimises."""
    out = source
    for stage in stages:
        out = out.transform(stage)
    return out


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run caller-written Spark SQL over the named DataFrames, which the
    text references as ``{name}``."""
    return spark.sql(query, **tables)


def rollup_by_unit(preds: DataFrame) -> DataFrame:
    """OHLCV bars per symbol for every UTC hour, day, week (from Monday) and
    month with a bar time; the document with the greatest _id stands for its
    bar time.  Prices that are NULL or NaN don't count as high or low."""
    bars = (preds.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol", "ts").agg(*[F.max_by(c, "_id").alias(c) for c in ("open", "high", "low", "close", "volume")]))
    micros = F.unix_micros("ts")
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    month = F.unix_date(F.trunc(F.date_from_unix_date(day), "month"))
    starts = {"hour": micros - F.pmod(micros, F.lit(3_600_000_000)), "day": day * F.lit(86_400_000_000),
              "week": (day - F.pmod(day + 3, F.lit(7))) * F.lit(86_400_000_000), "month": month * F.lit(86_400_000_000)}
    periods = F.array(*[F.struct(F.lit(u).alias("unit"), F.timestamp_micros(t.cast("long")).alias("period_start"))
                        for u, t in starts.items()])
    return (bars.withColumn("_period", F.explode(periods)).groupBy("symbol", "_period.unit", "_period.period_start")
            .agg(F.min_by("open", "ts").alias("open"), F.max(F.when(~F.isnan("high"), F.col("high"))).alias("high"),
                 F.min(F.when(~F.isnan("low"), F.col("low"))).alias("low"), F.max_by("close", "ts").alias("close"),
                 F.sum("volume").cast("long").alias("volume"), F.count(F.lit(1)).alias("bars")))


def with_outcome(result: DataFrame) -> DataFrame:
    """Every row of ``result`` plus ``outcome`` = 'rows'; a result with no
    rows becomes one row with outcome 'no rows' and NULL fields.

    Rows keep the order that the result has.  They are never joined to
    anything: the 'no rows' marker is a single row kept only when an anti join
    against one row of the result finds nothing.
    """
    spark = result.sparkSession
    marker = spark.range(1).select(F.lit(1).alias("_k"))
    any_row = result.limit(1).select(F.lit(1).alias("_k"))
    empty = marker.join(any_row, "_k", "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in result.schema.fields]
    marker_row = empty.select(*nulls, F.lit("no rows").alias("outcome"))
    return result.withColumn("outcome", F.lit("rows")).unionByName(marker_row)


def scalar_answer(result: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """One value: the first non-``_id`` field of the first row.

    Returns one row: ``field`` (its name), ``answer`` (as text) and
    ``outcome``: 'value', 'null answer' (the first row holds NULL) or
    'no rows' (the result is empty).
    """
    fields = [c for c in result.columns if c != "_id"]
    spark = result.sparkSession
    if not fields:
        return spark.createDataFrame([(None, None, "no field")], "field string, answer string, outcome string")
    name = fields[0]
    first = result.orderBy(*order) if order else result
    first = first.limit(1).select(F.col(name).cast("string").alias("answer"), F.lit(1).alias("_k"))
    marker = spark.range(1).select(F.lit(1).alias("_k"))
    joined = marker.join(first.withColumn("_found", F.lit(True)), "_k", "left")
    outcome = (F.when(F.col("_found").isNull(), "no rows")
               .when(F.col("answer").isNull(), "null answer").otherwise("value"))
    return joined.select(F.lit(name).alias("field"), "answer", outcome.alias("outcome"))
