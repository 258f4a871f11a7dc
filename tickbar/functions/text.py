"""Text renderings the dashboard and the trainer print."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The pandas functions are built inside factories so that they are shipped
# to Python workers by value: executors need pandas, not this package.
def _fixed_udf(places: int):
    @F.pandas_udf(T.StringType())
    def fixed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: "nan" if v is None or v != v else f"{float(v):.{places}f}")

    return fixed


def fixed_decimals(c, places: int) -> Column:
    """``c`` with exactly ``places`` decimals, rounded half to even from the
    exact binary value (227.125 gives 227.12, 0.00005 gives 0.0001);
    NULL and NaN give ``nan``.

    Spark's ``format_number`` and ``bround`` round the shortest decimal
    rendering instead of the binary value, and ``format_string`` rounds
    half up, so this small helper runs in Python.  It is only applied to
    one row per symbol.
    """
    return _fixed_udf(places)(_col(c))


def _shortest_udf():
    @F.pandas_udf(T.StringType())
    def shortest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: "nan" if v is None or v != v else repr(float(v)))

    return shortest


def shortest_text(c) -> Column:
    """The shortest decimal that reads back as the same double, as Python
    prints a float (101.0, 17.18224790480844); NULL and NaN give ``nan``.

    Java's renderer on JDK 17 is not always shortest and switches to
    exponents at other bounds, so this small helper runs in Python.
    """
    return _shortest_udf()(_col(c))


def r2_line(r2) -> Column:
    """``R2 Score: 0.0086`` as the trainer prints it; ``nan`` when missing."""
    return F.concat(F.lit("R2 Score: "), fixed_decimals(r2, 4))
