"""Stored predictions: typed reading, trailing windows, latest values and
prediction quality measured against the next bar's close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.text import fixed_decimals, shortest_text
from tickbar.functions.timecols import minutes_before, parse_iso_instant, utc_date
from tickbar.operators.ordering import global_position, next_after, null_safe_join, with_next, with_position
from tickbar.schemas import DEFAULT_FRAME_MINUTES, FRAME_MINUTES
from tickbar.session import materialize

PREDICTION_COLUMNS = ["_id", "symbol", "ts", "open", "high", "low", "close", "volume", "predicted_price"]


def read_predictions(docs: DataFrame) -> DataFrame:
    """Documents with the bar time parsed to an instant (NULL if it does not
    parse); everything else as stored."""
    return docs.select("_id", "symbol", parse_iso_instant("timestamp").alias("ts"),
                       "open", "high", "low", "close", "volume", "predicted_price")


def timed(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("ts").isNotNull())


def anchors(preds: DataFrame) -> DataFrame:
    """Per symbol (NULL is a symbol): newest bar time and document count."""
    return (timed(preds).groupBy("symbol")
            .agg(F.max("ts").alias("anchor"), F.count(F.lit(1)).alias("documents")))


def in_reach(rows: DataFrame, newest: DataFrame, minutes: int, ts: str = "ts") -> DataFrame:
    """The rows that any symbol's window may hold: windows start at the
    smallest of the ``newest`` times (one per symbol, column ``ts``) minus the
    frame or later.  As a literal, this bound reaches the scan of a typed store
    and prunes the folders of one partitioned by ``day``."""
    # In epoch microseconds, which no clock change of any zone can shift.
    low = newest.agg(F.min(F.unix_micros(ts))).first()[0]
    if low is None:
        return rows
    bound = low - minutes * 60_000_000
    if "day" in rows.columns:
        rows = rows.where(F.col("day") >= F.date_from_unix_date(F.lit(bound // 86_400_000_000)))
    return rows.where(F.col("ts") >= F.timestamp_micros(F.lit(bound)))


def trailing_window(preds: DataFrame, minutes: int | None = DEFAULT_FRAME_MINUTES) -> DataFrame:
    """Documents with ts >= the symbol's newest ts minus ``minutes``
    (inclusive).  ``None`` keeps every timed document.

    One pass over symbols and times finds where the earliest window starts;
    the rest reads the store from there on only.  The anchors are one row per
    symbol and are joined back on symbol; the join is broadcast by AQE when the
    anchor table is measured small and is a shuffle join otherwise.
    """
    rows = timed(preds)
    if minutes is None:
        return rows.select(*PREDICTION_COLUMNS)
    rows = in_reach(rows, anchors(preds), minutes, "anchor")
    joined = null_safe_join(rows, anchors(rows).select("symbol", "anchor"), ["symbol"])
    return joined.where(F.col("ts") >= minutes_before("anchor", minutes)).select(*PREDICTION_COLUMNS)


def frame_counts(preds: DataFrame, frames: list[int] = FRAME_MINUTES) -> DataFrame:
    """For every symbol and frame: documents in the window, distinct bar
    times and the first time.  One pass: documents are first counted per
    (symbol, ts), then every frame is a conditional aggregate over that
    table, unpivoted at the end."""
    per_time = timed(preds).groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("_docs"))
    a = per_time.groupBy("symbol").agg(F.max("ts").alias("_anchor"))
    joined = null_safe_join(per_time, a, ["symbol"])
    aggs = []
    for n in frames:
        inside = F.col("ts") >= minutes_before("_anchor", n)
        aggs += [F.sum(F.when(inside, F.col("_docs"))).alias(f"d{n}"),
                 F.count(F.when(inside, 1)).alias(f"b{n}"),
                 F.min(F.when(inside, F.col("ts"))).alias(f"f{n}")]
    wide = joined.groupBy("symbol").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("frame_minutes"), F.col(f"d{n}").cast("long").alias("documents"),
                 F.col(f"b{n}").cast("long").alias("bars"), F.col(f"f{n}").alias("first_ts"))
        for n in frames]))
    return wide.select("symbol", rows.alias("_r")).select("symbol", "_r.*")


def candlestick(preds: DataFrame, minutes: int | None = DEFAULT_FRAME_MINUTES) -> DataFrame:
    """The window's open/high/low/close series per symbol with a 1-based
    position by (ts, _id).  The window is cut and stored first, so that
    numbering and counting read its rows and not the whole store."""
    window = materialize(trailing_window(preds, minutes).select("_id", "symbol", "ts", "open", "high", "low", "close"), "window")
    positioned = with_position(window, ["symbol"], ["ts", "_id"], utc_date("ts"))
    return positioned.select("symbol", F.col("position").cast("int").alias("position"),
                             "ts", "open", "high", "low", "close")


def in_time_order(preds: DataFrame) -> DataFrame:
    """Every document with its position by ts (missing last), then _id."""
    order = [F.col("ts").asc_nulls_last(), F.col("_id").asc()]
    return (global_position(preds, order)
            .select("position", "_id", "symbol", "ts", "close", "predicted_price"))


def latest_per_symbol(preds: DataFrame) -> DataFrame:
    """Per symbol the document with the greatest (ts, _id)."""
    top = F.max(F.struct("ts", "_id", "close", "predicted_price", "volume")).alias("_top")
    return (timed(preds).groupBy("symbol").agg(top)
            .select("symbol", "_top.ts", "_top._id", "_top.close", "_top.predicted_price", "_top.volume"))


def insight_text(latest: DataFrame) -> DataFrame:
    """The dashboard line: close to 2 decimals, prediction unrounded."""
    text = F.concat(F.lit("Latest Close: "), fixed_decimals("close", 2),
                    F.lit(" | Predicted Price: "), shortest_text(F.col("predicted_price")), F.lit("  "))
    return latest.select("symbol", text.alias("text"))


def bars_from_predictions(preds: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): the latest stored copy (greatest _id).
    Documents without a time or a symbol are left out."""
    fields = ["_id", "open", "high", "low", "close", "volume", "predicted_price"]
    top = F.max(F.struct(*fields)).alias("_top")
    return (preds.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol", "ts").agg(top)
            .select("symbol", "ts", *[F.col(f"_top.{f}").alias(f) for f in fields]))


def relative_change(new: str, old: str) -> Column:
    """new / old - 1, or NULL where either isn't a finite number or old is 0."""
    usable = (F.abs(new) < float("inf")) & (F.abs(old) < float("inf")) & (F.col(old) != 0)
    return F.when(usable, F.col(new) / F.col(old) - 1)


def market_overview(preds: DataFrame) -> DataFrame:
    """Each symbol's newest bar, its change since the last bar of an earlier
    UTC day, and its position by predicted change, greatest first.

    Documents are reduced to the last bar of each symbol and day before a
    window looks at the day before.
    """
    last = F.max(F.struct("ts", "_id", "close", "predicted_price")).alias("_last")
    days = (preds.where(F.col("ts").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol", utc_date("ts").alias("day")).agg(last))
    by_day = Window.partitionBy("symbol").orderBy("day")
    newest = (days.select("symbol", "_last.*", F.lag("_last.close").over(by_day).alias("prev_close"),
                          F.lead("day").over(by_day).isNull().alias("_newest")).where("_newest")
              .withColumn("day_change", relative_change("close", "prev_close"))
              .withColumn("predicted_change", relative_change("predicted_price", "close")))
    placed = global_position(newest, [F.col("predicted_change").desc_nulls_last(), F.col("symbol")])
    return placed.select(F.col("position").cast("int").alias("position"), "symbol", "ts", "close", "prev_close", "day_change",
                         "predicted_price", "predicted_change")


def settled(preds: DataFrame, bars: DataFrame) -> DataFrame:
    """Each document with the first bar after its own: settled_ts,
    actual_close and err = prediction - close.

    The bar may come after a gap, a night or a weekend.  All three are NULL
    while it hasn't come, and for documents without a symbol or time.
    ``bars`` are complete and unique by symbol and ts.
    """
    found = next_after(preds.select("_id", "symbol", "ts", "predicted_price"), bars, "symbol", "ts", utc_date("ts"), ["close"])
    return found.select("_id", "symbol", "ts", "predicted_price", F.col("next_ts").alias("settled_ts"),
                        F.col("next_close").alias("actual_close"), (F.col("predicted_price") - F.col("next_close")).alias("err"))


def prediction_errors(preds: DataFrame) -> DataFrame:
    """Per stored bar: the next bar's close and err = prediction - next
    close, where prediction, close and next close are all numbers."""
    bars = bars_from_predictions(preds)
    nxt = with_next(bars, ["symbol"], ["ts"], utc_date("ts"), ["close"], prefix="next_")
    usable = F.lit(True)
    for c in ["predicted_price", "close", "next_close"]:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return (nxt.withColumn("err", F.when(usable, F.col("predicted_price") - F.col("next_close")))
            .withColumn("day", utc_date("ts")))


def error_by_symbol(errors: DataFrame) -> DataFrame:
    e = errors.where(F.col("err").isNotNull())
    sst = F.var_pop("next_close") * F.count(F.lit(1))
    sse = F.sum(F.pow("err", 2))
    return (e.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs("err")).alias("mae"),
                 F.sqrt(F.avg(F.pow("err", 2))).alias("rmse"),
                 F.avg("err").alias("bias"),
                 F.when(sst > 0, 1 - sse / sst).alias("r2")))


def direction_hits(errors: DataFrame) -> DataFrame:
    e = errors.where(F.col("err").isNotNull()
                     & (F.col("predicted_price") != F.col("close"))
                     & (F.col("next_close") != F.col("close")))
    hit = F.signum(F.col("predicted_price") - F.col("close")) == F.signum(F.col("next_close") - F.col("close"))
    return (e.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(hit, 1)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("n")))


def daily_errors(errors: DataFrame) -> DataFrame:
    e = errors.where(F.col("err").isNotNull())
    return (e.groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs("err")).alias("mae"),
                 F.max(F.abs("err")).alias("max_abs_err"),
                 F.avg("err").alias("bias")))


def error_percentiles(errors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of |err| per symbol.  The
    sketch's rank error is 1/accuracy of n, well inside one percent."""
    e = errors.where(F.col("err").isNotNull()).withColumn("_abs", F.abs("err"))
    q = F.percentile_approx("_abs", [0.5, 0.9, 0.99], accuracy)
    return (e.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_bars_per_day(preds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact documents and an HyperLogLog++ count of distinct
    (symbol, ts); the relative standard deviation is ``rsd``."""
    rows = timed(preds).withColumn("day", utc_date("ts"))
    approx = F.approx_count_distinct(F.struct("symbol", "ts"), rsd)
    return (rows.groupBy("day").agg(F.count(F.lit(1)).alias("documents"), approx.alias("_bars"))
            .select("day", "documents", F.least("_bars", "documents").alias("bars")))

