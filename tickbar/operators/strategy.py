"""What trading on the stored predictions would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators.ordering import linear_recurrence, with_next


def replay_strategy(bars: DataFrame) -> DataFrame:
    """One row per symbol: hold it from a bar to the next only where the
    prediction is above the close, beside holding it throughout.

    ``bars`` are unique by symbol and ts; those whose close isn't a finite
    number above 0 are left out.  Capital starts at 1 and trades cost nothing.
    max_drawdown is the largest share by which capital fell below its highest
    value until then.
    """
    close = F.col("close")
    priced = bars.where((close > 0) & (close < float("inf"))).select("symbol", "ts", "close", "predicted_price")
    steps = with_next(priced, ["symbol"], ["ts"], utc_date("ts"), ["close"], prefix="next_")
    held = (F.col("predicted_price") > close) & ~F.isnan("predicted_price") & F.col("next_close").isNotNull()
    steps = steps.withColumn("held", F.coalesce(held, F.lit(False)))
    growth = F.when(F.col("held"), F.col("next_close") / close).otherwise(F.lit(1.0))
    # Gain = capital - 1 after the step: it starts from 0, as a recurrence does.
    steps = linear_recurrence(steps, ["symbol"], "ts", utc_date("ts"), {"gain": (growth, growth - 1)})

    in_day = Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (steps.withColumn("day", utc_date("ts")).withColumn("capital", F.col("gain") + 1)
            .withColumn("fall", 1 - F.col("capital") / F.max("capital").over(in_day))
            .groupBy("symbol", "day")
            .agg(F.count("*").alias("bars"), F.count_if("held").alias("held"), F.max("fall").alias("fall"),
                 F.max("capital").alias("high"), F.min("capital").alias("low"), F.max_by("capital", "ts").alias("capital"),
                 F.min_by("close", "ts").alias("first"), F.max_by("close", "ts").alias("last")))
    # Where an earlier day was higher, capital has fallen from there.
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.lit(1.0), F.max("high").over(earlier))
    return (days.withColumn("fall", F.greatest("fall", 1 - F.col("low") / before))
            .groupBy("symbol")
            .agg(F.sum("bars").alias("bars"), F.sum("held").alias("held"), F.max_by("capital", "day").alias("final_capital"),
                 (F.max_by("last", "day") / F.min_by("first", "day")).alias("buy_hold"), F.max("fall").alias("max_drawdown")))
