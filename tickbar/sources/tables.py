"""Read the input tables with explicit schemas.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
files); the folder is always an argument.  Explicit schemas mean no
inference pass and a stable plan, and Parquet gives column pruning and
predicate pushdown for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickbar.schemas import TABLES


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


# Reader options per file format: CSV files carry a header line and ISO
# times with an offset; JSON files hold one object per line.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX", "nanValue": "NaN"},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"},
}


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet", missing_ok: bool = False) -> DataFrame:
    """One input table by name (``<root>/<name>.<fmt>``), read with its
    declared schema: Parquet, CSV or JSON.  With ``missing_ok``, a table
    that was never written reads as empty."""
    schema = schema or TABLES[name]
    try:
        reader = spark.read.schema(schema).format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
        return reader.load(table_path(root, name, fmt))
    except AnalysisException:
        if missing_ok:
            return empty(spark, schema)
        raise


def trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_history")


def bar_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_messages")


def prediction_docs(spark: SparkSession, root: str) -> DataFrame:
    """The prediction store; before the first write it is an empty table."""
    return read_table(spark, root, "prediction_docs", missing_ok=True)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty, typed table: what a store returns before its first write."""
    return spark.createDataFrame([], schema)
