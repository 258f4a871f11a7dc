"""Time columns computed from epoch microseconds, so they are UTC whatever
the session time zone is, and stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date and time with a UTC offset or Z, space or T separator.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text) -> Column:
    """ISO-8601 text with an offset or Z to an instant; NULL if it does not parse.

    Text without an offset is refused rather than read in a local zone.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def floor_time(ts, seconds: int) -> Column:
    """Start of the fixed UTC bucket of ``seconds`` that holds ``ts``."""
    us = epoch_micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    us = epoch_micros(ts)
    day = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def utc_hour(ts) -> Column:
    """The UTC hour (0-23) of an instant."""
    us = epoch_micros(ts)
    return F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_utc_text(ts) -> Column:
    """An instant as ``YYYY-MM-DD HH:MM:SS+00:00`` (fraction only when present)."""
    us = epoch_micros(ts)
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    hh = F.floor(in_day / F.lit(MICROS_PER_HOUR))
    mm = F.floor(F.pmod(in_day, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    ss = F.floor(F.pmod(in_day, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND))
    frac = F.pmod(in_day, F.lit(MICROS_PER_SECOND))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.when(
        us.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d%s+00:00",
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            hh.cast("int"), mm.cast("int"), ss.cast("int"), frac_text,
        ),
    )


def minutes_before(ts, minutes) -> Column:
    """``ts`` minus a whole number of minutes (a column or a Python int)."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(epoch_micros(ts) - m.cast("long") * F.lit(MICROS_PER_MINUTE))
