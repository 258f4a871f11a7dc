"""The bar message wire format.

A message is keyed by symbol (UTF-8 bytes) and its value is one UTF-8 JSON
object with the fields timestamp, open, high, low, close and volume.  The
decoder uses a fixed schema and checks every field, because ``from_json``
alone lets NaN, infinities, empty values and unrelated objects through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbar.functions.timecols import iso_utc_text, parse_iso_instant
from tickbar.schemas import PRICE_COLUMNS, WIRE_VALUE

_CORRUPT = "_corrupt_record"
_TYPED = T.StructType(WIRE_VALUE.fields + [T.StructField(_CORRUPT, T.StringType())])
# The same fields read as text, to tell a missing field from a mistyped one.
_RAW = T.StructType([T.StructField(f.name, T.StringType()) for f in WIRE_VALUE.fields])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_key(symbol) -> Column:
    """Symbol as UTF-8 bytes."""
    return F.encode(_col(symbol), "UTF-8")


def encode_value(ts="ts", open_="open", high="high", low="low", close="close",
                 volume="volume") -> Column:
    """UTF-8 JSON bytes of one bar, fields in wire order.

    Doubles are written as Java renders them, which always reads back as the
    same double; the time is UTC text with an explicit +00:00 offset.
    """
    c = _col  # a short name keeps the field list readable
    record = F.struct(
        iso_utc_text(c(ts)).alias("timestamp"),
        c(open_).cast("double").alias("open"),
        c(high).cast("double").alias("high"),
        c(low).cast("double").alias("low"),
        c(close).cast("double").alias("close"),
        c(volume).cast("long").alias("volume"),
    )
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def clean_symbol(key) -> Column:
    """Message key read as UTF-8, trimmed of white space and upper-cased."""
    text = F.regexp_replace(_col(key).cast("string"), r"^\s+|\s+$", "")
    return F.upper(text)


# Standard JSON only: Spark's reader would also take single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def decode_frame(df: DataFrame, key: str = "key", value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode and judge every message of ``df``.

    Adds ``valid`` (never NULL), ``reason`` (NULL when valid, otherwise the
    first problem found) and the bar fields ``symbol``, ``ts``, ``open``,
    ``high``, ``low``, ``close``, ``volume`` (NULL on invalid rows) to the
    columns in ``keep`` (all columns when None).

    The JSON is parsed once per message in its own projection: the checks
    refer to the parsed struct many times, and Catalyst keeps a projection
    apart when folding it into the next would repeat an expensive
    expression.  The text-typed parse that tells a missing field from a
    mistyped one runs only for invalid messages.
    """
    keep = list(df.columns) if keep is None else list(keep)
    text = F.col(value).cast("string")
    parsed = df.select(
        *keep,
        F.col(key).isNull().alias("_no_key"),
        clean_symbol(key).alias("_symbol"),
        F.col(value).isNull().alias("_no_value"),
        text.alias("_text"),
        F.btrim(text, F.lit(" \t\r\n")).alias("_trimmed"),
        # The parser stops after the first value; inside an array, anything
        # that follows it changes the number of elements or breaks the array.
        F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).alias("_values"),
        F.from_json(text, _TYPED, {**STRICT, "columnNameOfCorruptRecord": _CORRUPT}).alias("_p"))
    p = F.col("_p")
    ts = parse_iso_instant(p["timestamp"])
    any_field = F.coalesce(*[p[f.name].isNotNull() for f in WIRE_VALUE.fields], F.lit(False))
    structural: list[tuple[Column, str]] = [
        (F.col("_no_key"), "missing key"),
        (F.coalesce(F.col("_symbol"), F.lit("")) == "", "empty key"),
        (F.col("_no_value"), "missing value"),
        (F.col("_trimmed") == "", "empty value"),
        (~(F.col("_trimmed").startswith("{") & F.col("_trimmed").endswith("}")), "not a json object"),
        (F.coalesce(F.col("_values"), F.lit(0)) != 2, "malformed json"),
        (p.isNull() | (p[_CORRUPT].isNotNull() & ~any_field), "malformed json"),
    ]
    valid = F.lit(True)
    for cond, _ in structural:
        valid = valid & ~F.coalesce(cond, F.lit(True))
    valid = valid & ts.isNotNull()
    for name in PRICE_COLUMNS:
        valid = valid & F.coalesce(_finite(p[name]), F.lit(False))
    valid = valid & p["volume"].isNotNull()
    judged = parsed.select("*", F.coalesce(valid, F.lit(False)).alias("valid"), ts.alias("_ts"))
    raw = F.when(~F.col("valid"), F.from_json(F.col("_text"), _RAW, STRICT))
    judged = judged.select("*", raw.alias("_raw"))
    r = F.col("_raw")
    checks = structural + [
        (r["timestamp"].isNull(), "missing timestamp"),
        (F.col("_ts").isNull(), "bad timestamp"),
    ]
    for name in PRICE_COLUMNS:
        checks += [
            (r[name].isNull(), f"missing {name}"),
            (p[name].isNull(), f"{name} not a number"),
            (~_finite(p[name]), f"{name} not finite"),
        ]
    checks += [
        (r["volume"].isNull(), "missing volume"),
        (p["volume"].isNull(), "volume not a 64-bit integer"),
    ]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(label)).otherwise(reason)
    v = F.col("valid")
    out = [F.when(v, F.col("_symbol")).alias("symbol"), F.when(v, F.col("_ts")).alias("ts")]
    out += [F.when(v, p[name]).alias(name) for name in PRICE_COLUMNS + ["volume"]]
    return judged.select(*keep, "valid", F.when(~v, reason).alias("reason"), *out)
