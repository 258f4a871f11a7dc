"""Filter interaction audit: what each quality filter removes, in every order.

Filters that run one after the other hide each other's work: a document that
two of them reject counts only for the first.  The audit marks each document
with the filters that it fails, counts the documents of each combination, and
then goes through all orders of the filters on those counts alone.  A recursive
query extends every prefix of an order by each filter not used in it yet; the
bits of the filters applied so far tell what is still there to be removed.

The filters, by letter:
A  fewer than 100 words
B  fewer than 80 distinct words in 100
C  more than 10 capital letters (A-Z) in 100 characters
D  holds one of # $ % & * |
E  the same text as a document with a smaller id
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.session import WorkTables, materialize

LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INNER_BYTES = bytes(range(0x80, 0xC0))   # bytes of a UTF-8 character after its first
_SYMBOLS = re.compile(rb"[#$%&*|]")


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, one bit each from A up."""
    words = text.split()   # at ASCII white space
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _INNER_BYTES))
    failed = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * characters,
              _SYMBOLS.search(text) is not None)
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def _marked(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text) to doc_id, part, failed, digest."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.md5(text).digest() for text in texts], pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    return docs.mapInArrow(mark, "doc_id long, part string, failed int, digest binary")


def failure_cells(docs: DataFrame, labels: DataFrame, tables: WorkTables) -> DataFrame:
    """Count documents by part and failed filters: part, failed, docs, good, toxic.

    ``docs`` has doc_id, text and lang, which names the part (null: the empty
    string); a null text is an empty one.  ``labels`` has doc_id, quality and
    toxic; unlabelled documents are neither good nor toxic.  Rows that share
    the smallest id of a text, and rows without an id, are no copies.
    """
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).cast("long").alias("good"),
                                            F.max(F.col("toxic") == 1).cast("long").alias("toxic"))
    rows = _marked(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")).join(
        labelled, "doc_id", "left").na.fill(0, ["good", "toxic"])
    same = ["digest", "part", "failed", "good", "toxic"]
    # Copies are counted in two steps, so that no task or group holds all
    # rows of a text, however often it is repeated.
    groups = tables.write(
        rows.groupBy(*same, "doc_id").agg(F.count("*").alias("docs")).groupBy(*same)
        .agg(F.sum("docs").alias("docs"), F.min("doc_id").alias("first"), F.min_by("docs", "doc_id").alias("of_first"),
             F.coalesce(F.sum(F.expr("if(doc_id is null, docs, 0)")), F.lit(0)).alias("unnamed")))
    first = groups.groupBy("digest").agg(F.min("first").alias("smallest"))
    originals = F.expr("unnamed + if(first = smallest, of_first, 0)")
    split = groups.join(first, "digest").withColumn("originals", F.coalesce(originals, "unnamed")).select(
        "part", "good", "toxic",
        F.explode(F.array(F.struct("failed", F.col("originals").alias("docs")),
                          F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"),
                                   (F.col("docs") - F.col("originals")).alias("docs")))).alias("cell"))
    return (split.select("part", "cell.failed", "cell.docs", (F.col("good") * F.col("cell.docs")).alias("good"),
                         (F.col("toxic") * F.col("cell.docs")).alias("toxic"))
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]))


# One row for each prefix of an order and each cell.  ``applied`` holds the bits
# of the filters before the prefix's last one, whose own bit is ``bit``.
PREFIXES_SQL = """
WITH RECURSIVE prefixes (part, failed, docs, good, toxic, prefix, applied, bit) AS (
  SELECT part, failed, docs, good, toxic, '', 0, 0 FROM {cells}
  UNION ALL
  SELECT part, failed, docs, good, toxic, concat(prefix, substring({letters}, k + 1, 1)), applied | bit, shiftleft(1, k)
  FROM prefixes LATERAL VIEW explode(sequence(0, length({letters}) - 1)) AS k
  WHERE (applied | bit) & shiftleft(1, k) = 0
)
SELECT part, prefix,
       sum(if(failed & (applied | bit) = 0, docs, 0)) AS kept,
       sum(if(failed & applied = 0 AND failed & bit <> 0, docs, 0)) AS removed,
       sum(if(failed & applied <> 0 AND failed & bit <> 0, docs, 0)) AS redundant,
       sum(if(failed = bit, docs, 0)) AS unique_fails,
       sum(if(failed & applied = 0 AND failed & bit <> 0, good, 0)) AS good_lost,
       sum(if(failed & applied = 0 AND failed & bit <> 0, toxic, 0)) AS toxic_lost
FROM prefixes WHERE prefix <> '' GROUP BY part, prefix
"""

# Each step of a full order is the order's prefix of that length.
ORDERS_SQL = """
SELECT o.part, o.prefix AS filter_order, CAST(length(s.prefix) AS INT) AS step, s.kept, s.removed, s.redundant,
       s.unique_fails, s.good_lost, s.toxic_lost,
       sum(s.removed) OVER (PARTITION BY o.part, right(s.prefix, 1)) AS shapley
FROM {steps} o JOIN {steps} s ON s.part = o.part AND startswith(o.prefix, s.prefix)
WHERE length(o.prefix) = {length}
"""


@contextmanager
def _any_number_of_parts(spark: SparkSession) -> Iterator[None]:
    """Each part adds some ten thousand rows to the recursion, whose default limit is a million."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step.

    Counts of documents: kept after the step, removed by it, redundant (fail
    its filter but were gone already), unique_fails (fail this filter only),
    good_lost and toxic_lost (removed ones with that label), and shapley, what
    the step's filter removes summed over all orders.  No documents, no rows.
    """
    spark = docs.sparkSession
    with WorkTables(spark, "filter-audit") as tables, _any_number_of_parts(spark):
        cells = tables.write(failure_cells(docs, labels, tables).coalesce(1))
        steps = tables.write(spark.sql(PREFIXES_SQL, cells=cells, letters=LETTERS))
        return materialize(spark.sql(ORDERS_SQL, steps=steps, length=len(LETTERS)), "filter-audit")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters on all documents, by language."""
    return filter_audit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
