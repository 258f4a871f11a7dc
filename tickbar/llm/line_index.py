"""Line dedup that can be undone: an index of which documents hold which lines.

The first document with a line keeps it and all others lose theirs.  Documents
come and go, so the index must know when a line's holder leaves.  It has two
parts, both Parquet tables in one folder:

* ``references``: exact, one row whenever a document starts or stops holding a
  line.  The last change of a document and line counts, so a change that runs
  twice, or a document added twice, makes no difference.
* ``filters``: a cuckoo filter for each shard of the lines.  A line held by one
  document has one copy in it, a line held by several has two.  It tells
  without a look at the references that a line is new, or held only once, as
  most are; the others are counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.cuckoo import CuckooFilter
from tickbar.session import WorkTables, materialize

SPACE = b" \t\n\x0b\x0c\r"
LEAST_CHARACTERS = 10
# A shard's filter and its changed lines are held in one task.
LINES_PER_SHARD = 1_000_000
# Lookups in a shard are spread over so many tasks, as one line may be in a
# third of all documents.
SLICES = 32

FILTERS = "shard int, shards int, slots int, filter binary"


def line_key(line: bytes) -> bytes | None:
    """What lines must share to be copies, or None for a line too short to
    count: ASCII white space at the ends and the case of A-Z don't matter."""
    line = line.strip(SPACE).lower()
    if len(line) < 4 * LEAST_CHARACTERS and len(line.decode("utf-8", "replace")) < LEAST_CHARACTERS:
        return None
    return hashlib.md5(line).digest()


def held_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to one row (doc_id, key) for each different line of each text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{line_key(line) for line in (text or b"").split(b"\n")} - {None}
                     for text in batch["text"].cast(pa.binary()).to_pylist()]
            ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array([key for keys in found for key in keys], pa.binary())],
                                             ["doc_id", "key"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(split, "doc_id long, key binary")


def _update(changed: pa.Table, stored: pa.Table) -> pa.Table:
    """Bring one shard's filter up to date with ``changed``: key, copies to add (or, below 0, to remove)."""
    if len(stored):
        own = CuckooFilter.from_bytes(stored["filter"][0].as_py(), stored["slots"][0].as_py())
        shard, shards = stored["shard"][0], stored["shards"][0]
    else:
        own = CuckooFilter.for_keys(pc.sum(changed["copies"]).as_py())
        shard, shards = changed["shard"][0], changed["shards"][0]
    for copies in (-2, -1, 1, 2):
        keys = changed.filter(pc.equal(changed["copies"], copies))["key"].to_pylist()
        for _ in range(abs(copies) if keys else 0):
            (own.add if copies > 0 else own.remove)(keys)
    return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "shards": pa.array([shards.as_py()], pa.int32()),
                     "slots": pa.array([own.table.shape[1]], pa.int32()), "filter": pa.array([own.table.tobytes()], pa.binary())})


class LineIndex:
    """The lines of a changing set of documents, kept in the folder ``path``.

    Changes are numbered by the caller, each higher than the one before.  One
    that failed half-way is run again under its number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _filters(self) -> tuple[int, DataFrame]:
        """The last finished change and the filters that it left."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/filters/change=*/_SUCCESS")
        found = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop) or []
        last = max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=-1)
        if last < 0:
            return last, self.spark.createDataFrame([], FILTERS)
        return last, self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters/change={last}")

    def _holders(self, last: int) -> DataFrame:
        """(key, doc_id) of every line that a document holds after change ``last``."""
        if last < 0:
            return self.spark.createDataFrame([], "key binary, doc_id long")
        log = self.spark.read.schema("key binary, doc_id long, held boolean, change long").parquet(f"{self.path}/references")
        return (log.where(F.col("change") <= last).groupBy("key", "doc_id").agg(F.max_by("held", "change").alias("held"))
                .where("held").select("key", "doc_id"))

    def _with_copies(self, rows: DataFrame, filters: DataFrame, least: int) -> DataFrame:
        """The rows (key, doc_id) whose line has at least ``least`` copies in its filter.

        Each slice of a shard's rows is sorted behind a copy of its filter
        and streamed past it, so a task holds one filter and one batch.
        """
        first = filters.select("shards").first()
        if first is None:
            return rows.limit(0)
        shard = F.pmod(F.xxhash64("key"), F.lit(first[0])).cast("int")
        slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
        routed = (rows.select("key", "doc_id", shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"))
                  .unionByName(filters.select("shard", "slots", "filter", slices.alias("slice")), allowMissingColumns=True)
                  .repartition("shard", "slice").sortWithinPartitions("shard", "slice", F.col("filter").isNull()))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, of_shard = None, None
            for batch in batches:
                shards, tables = batch["shard"].to_numpy(), batch["filter"]
                is_filter = tables.is_valid().to_numpy(zero_copy_only=False)
                new_run = np.flatnonzero(np.diff(shards, prepend=-1) | is_filter | np.roll(is_filter, 1)).tolist()
                for start, end in zip(new_run, new_run[1:] + [len(batch)]):
                    if is_filter[start]:
                        current = CuckooFilter.from_bytes(tables[start].as_py(), batch["slots"][start].as_py())
                        of_shard = shards[start]
                    elif shards[start] == of_shard:  # a shard without a filter holds no line
                        run = batch.slice(start, end - start).select(["key", "doc_id"])
                        yield run.filter(pa.array(current.count(run["key"].to_pylist()) >= least))

        return routed.select("key", "doc_id", "shard", "slots", "filter").mapInArrow(look_up, "key binary, doc_id long")

    def _change(self, number: int, rows: DataFrame, held: bool) -> None:
        """Record that documents start or stop holding lines (key, doc_id)."""
        last, filters = self._filters()
        if number < last:
            raise ValueError(f"change {number} comes after change {last}")
        if number == last:
            return
        with WorkTables(self.spark, "line-index") as tables:
            rows = tables.write(rows.distinct())
            known = tables.write(self._with_copies(rows, filters, 1).select("key").distinct())
            before = self._holders(last).join(known, "key", "left_semi")
            state = (before.select("key", "doc_id", F.lit(1).alias("was"), F.lit(None).cast("int").alias("now"))
                     .union(rows.select("key", "doc_id", F.lit(0), F.lit(int(held)))))
            counts = (state.groupBy("key", "doc_id").agg(F.max("was").alias("was"), F.max("now").alias("now"))
                      .groupBy("key").agg(F.sum("was").alias("was"), F.sum(F.coalesce("now", "was")).alias("now")))
            copies = F.least("now", F.lit(2)) - F.least("was", F.lit(2))
            changed = tables.write(counts.select("key", copies.cast("int").alias("copies")).where("copies <> 0"))
            first = filters.select("shards").first()
            shards = first[0] if first else changed.count() // LINES_PER_SHARD + 1
            changed = changed.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"),
                                     F.lit(shards).alias("shards"), "key", "copies")
            (rows.withColumn("held", F.lit(held)).write.mode("overwrite")
             .parquet(f"{self.path}/references/change={number}"))
            (changed.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_update, FILTERS)
             .write.mode("overwrite").parquet(f"{self.path}/filters/change={number}"))

    def add(self, docs: DataFrame, number: int) -> None:
        """Take in documents (doc_id, text).  Rows that share an id are one document; rows without one are left out."""
        self._change(number, held_lines(docs), True)

    def remove(self, ids: DataFrame, number: int) -> None:
        """Forget the documents with these ids (doc_id): lines that only they kept from others are free again."""
        last, _ = self._filters()
        self._change(number, self._holders(last).join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
                     .select("key", "doc_id"), False)

    def repeats(self) -> DataFrame:
        """(doc_id, key) of the lines that a document with a smaller id holds too."""
        last, filters = self._filters()
        several = self._with_copies(self._holders(last), filters, 2)
        first = several.groupBy("key").agg(F.min("doc_id").alias("first"))
        return several.join(first, "key").where("doc_id > first").select("doc_id", "key")


def drop_repeated_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the lines listed in ``repeats``: doc_id,
    text, n_lines (before) and n_dropped.  A null text is one empty line."""
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["keys"].to_pylist()):
                lines = (text or b"").split(b"\n")
                gone = set(keys or ())
                kept = [line for line in lines if line_key(line) not in gone] if gone else lines
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    of_doc = repeats.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    return (docs.select("doc_id", "text").join(of_doc, "doc_id", "left").select("doc_id", "text", "keys")
            .mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Index the lines of all documents and drop those that an earlier document has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with WorkTables(spark, "all-lines") as tables:
        index = LineIndex(spark, tables.path)
        index.add(docs, 0)
        repeats = materialize(index.repeats(), "repeated-lines")
    kept = drop_repeated_lines(docs, repeats)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
