"""Technical indicators of a price series: exponential averages and relative strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.functions.timecols import utc_date
from tickbar.operators.ordering import linear_recurrence, with_next, with_position


def indicators(bars: DataFrame, spans: tuple[int, ...] = (12, 26), strength: int = 14) -> DataFrame:
    """symbol, ts, close with an exponential average per span and the relative
    strength index, over each symbol's whole history.

    ``bars`` are unique by symbol and ts; those whose close isn't a finite
    number are left out.  An average starts at the first close.  Mean gain and
    loss start as plain means of the first ``strength`` changes; until then,
    and while neither has moved, there is no index.
    """
    finite = F.col("close").isNotNull() & ~F.isnan("close") & (F.abs("close") != float("inf"))
    rows = with_position(bars.where(finite).select("symbol", "ts", "close"), ["symbol"], ["ts"], utc_date("ts"))
    # The next row in falling time is the bar before.
    rows = with_next(rows.withColumn("_back", -F.unix_micros("ts")), ["symbol"], ["_back"], -F.unix_date(utc_date("ts")),
                     ["close"], prefix="_before_").drop("_back")
    first = F.col("position") == 1
    terms = {f"ema{n}": (F.when(first, 0).otherwise(1 - 2 / (n + 1)),
                         F.when(first, F.col("close")).otherwise(F.col("close") * (2 / (n + 1)))) for n in spans}
    change = F.coalesce(F.col("close") - F.col("_before_close"), F.lit(0.0))
    fading = F.when(F.col("position") <= strength + 1, 1).otherwise((strength - 1) / strength)
    terms |= {"_gain": (fading, F.greatest(change, F.lit(0.0)) / strength), "_loss": (fading, F.greatest(-change, F.lit(0.0)) / strength)}
    moved = F.col("_gain") + F.col("_loss")
    index = F.when((F.col("position") > strength) & (moved != 0), 100 * F.col("_gain") / moved)
    return linear_recurrence(rows, ["symbol"], "ts", utc_date("ts"), terms).select(
        "symbol", "ts", "close", *[f"ema{n}" for n in spans], index.alias(f"rsi{strength}"))
