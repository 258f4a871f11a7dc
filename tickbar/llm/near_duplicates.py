"""Near-duplicate documents: an exact Jaccard join on word n-grams.

The n-grams of all documents share one global order.  The order is cut into
fragments, so each document becomes a few short segments; the overlap of two
documents is counted fragment by fragment and summed per pair.

Comparing every pair is out of reach, so three exact filters come first:

1. Documents with equal n-gram sets form one class with one representative.
2. Two similar documents share at least a twentieth of their n-grams among
   the first quarter of each in hash order.  A document with fewer repeated
   n-grams there has no partner and is done.  Most documents end here.
3. The rest are linked to one leader for each fragment, the smallest document
   whose segment begins alike.  That joins large groups of copies with a
   number of comparisons proportional to the group.  Only pairs whose
   documents are still apart are then looked up by their rarest n-grams.

So every link between different groups is found, and no group of copies is
expanded into its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.components import connected_components
from tickbar.llm.words import SPACED_WORDS, split_words, window_hashes
from tickbar.session import WorkTables, materialize

FRAGMENTS = 8
# N-grams are counted in so many passes, each over its slice of them, so that
# only one slice at a time is on disk for a shuffle.
PASSES = 4
SKETCH_LONGS = 8


def _gram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, words in split_words(texts, SPACED_WORDS):
        grams = window_hashes(words.hashes, length)
        for a, z in zip(words.first[:-1], words.first[1:]):
            if z - a >= length:
                yield np.unique(grams[a:z - length + 1])
            elif z > a:  # fewer words than an n-gram: the sequence is the only one
                yield window_hashes(words.hashes[a:z], z - a) + np.uint64(z - a)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _least_overlap(n: int | np.ndarray, percent: int) -> np.ndarray:
    """The fewest n-grams that a set of n shares with a similar set."""
    return -(-n * percent // 100)


def _early_shared(n: int | np.ndarray) -> np.ndarray:
    """How many shared n-grams the early part of a set of n is sized for."""
    return n // 20 + 1


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sketch(grams: np.ndarray) -> np.ndarray:
    """One bit per bucket of n-grams, set if the set has an odd number there.
    Each n-gram that two sets don't share changes one bit, so the bits in
    which their sketches differ are at most as many as those n-grams."""
    buckets = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % (64 * SKETCH_LONGS)
    return np.packbits(np.bincount(buckets, minlength=64 * SKETCH_LONGS) & 1).view(np.int64)


def gram_profiles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, text) to doc_id, n_shingles, set_key (equal for equal sets) and
    the early n-grams in hash order."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, early = [], [], []
            for grams in _gram_sets(batch["text"], length):
                n = len(grams)
                sizes.append(n)
                weights = np.arange(1, 2 * n, 2, dtype=np.uint64)
                keys.append(f"{n}:{int(grams.sum()):x}:{int((grams * weights).sum()):x}"
                            f":{int(np.bitwise_xor.reduce(grams * grams)) if n else 0:x}")
                early.append(grams[:n - int(_least_overlap(n, percent)) + int(_early_shared(n))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), _lists(early)],
                ["doc_id", "n_shingles", "set_key", "early"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_key string, early array<long>")


def gram_segments(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text) to one row for each fragment of the n-gram order that the
    document has n-grams in: doc_id, n, sketch, fragment, grams."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)
        for batch in batches:
            ids, sizes, sketches, fragments, segments = [], [], [], [], []
            for doc_id, grams in zip(batch["doc_id"].to_pylist(), _gram_sets(batch["text"], length)):
                sketch = _sketch(grams)
                for k, part in enumerate(np.split(grams, np.searchsorted(grams, edges))):
                    if len(part):
                        ids.append(doc_id)
                        sizes.append(len(grams))
                        sketches.append(sketch)
                        fragments.append(k)
                        segments.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), _lists(sketches),
                 pa.array(fragments, pa.int32()), _lists(segments)], ["doc_id", "n", "sketch", "fragment", "grams"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, n long, sketch array<long>, fragment int, grams array<long>")


def _early_repeats(reps: DataFrame, tables: WorkTables) -> DataFrame:
    """(doc_id, n_shingles, repeats): how many early n-grams of a
    representative are also among another's; none gives no row."""
    found = []
    for k in range(PASSES):
        grams = reps.select("doc_id", "n_shingles", F.explode(F.expr(f"filter(early, g -> pmod(g, {PASSES}) = {k})")).alias("gram"))
        repeated = grams.groupBy("gram").count().where("count > 1").select("gram")
        found.append(tables.write(grams.join(repeated, "gram", "left_semi").groupBy("doc_id", "n_shingles")
                                  .agg(F.count("*").alias("repeats"))))
    return reduce(DataFrame.union, found).groupBy("doc_id", "n_shingles").agg(F.sum("repeats").alias("repeats"))


def similar_pairs(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets reach the similarity: overlaps are
    counted in each fragment and summed for each pair."""
    left = segments.select(F.col("doc_id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("g_a"))
    right = segments.select(F.col("doc_id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("g_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("g_a", "g_b")).alias("shared"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and sketches of two documents allow the similarity.
    ``a`` and ``b`` are structs with n and sketch."""
    differ = " + ".join(f"bit_count({a}.sketch[{k}] ^ {b}.sketch[{k}])" for k in range(SKETCH_LONGS))
    return F.expr(f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
                  f" and {100 + percent} * ({differ}) <= {100 - percent} * ({a}.n + {b}.n)")


def _leader_pairs(segments: DataFrame, percent: int) -> DataFrame:
    """Each document with the smallest one whose segment begins alike."""
    heads = segments.select(F.struct("doc_id", "n", "sketch").alias("doc"), "fragment",
                            F.element_at("grams", 1).alias("head"))
    leaders = heads.groupBy("fragment", "head").agg(F.min("doc").alias("first"))
    return (heads.join(leaders, ["fragment", "head"])
            .where((F.col("first.doc_id") != F.col("doc.doc_id")) & _may_be_similar("doc", "first", percent))
            .select(F.col("first.doc_id").alias("a"), F.col("doc.doc_id").alias("b")).distinct())


def _apart_pairs(segments: DataFrame, groups: DataFrame, percent: int, tables: WorkTables) -> DataFrame:
    """Pairs of documents in different groups that may be similar: they share
    one of their rarest n-grams, as any similar pair does."""
    with WorkTables(segments.sparkSession, "repeated-grams") as counted:
        return _pairs_of_rare(segments, groups, percent, reduce(DataFrame.union, [
            counted.write(_repeated_grams(segments.where(f"fragment % {PASSES} = {k}"))) for k in range(PASSES)]), tables)


def _repeated_grams(segments: DataFrame) -> DataFrame:
    """(doc_id, df, gram): the n-grams that other documents hold too, and how many hold them."""
    grams = segments.select("doc_id", F.explode("grams").alias("gram"))
    repeated = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    return grams.join(repeated, "gram").select("doc_id", "df", "gram")


def _pairs_of_rare(segments: DataFrame, groups: DataFrame, percent: int, repeated: DataFrame, tables: WorkTables) -> DataFrame:
    # N-grams of one document only come first in the order and match nothing.
    ranked = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("order"))
    sizes = segments.groupBy("doc_id").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    alone = F.expr("n - size(order)")
    kept = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(order))")
    rare = (ranked.join(sizes, "doc_id").where(kept > 0).join(groups, F.col("doc_id") == F.col("id"), "left")
            .select(F.struct("doc_id", "n", "sketch").alias("doc"), F.coalesce("component", "doc_id").alias("component"),
                    alone.alias("alone"), F.posexplode(F.slice("order", F.lit(1), kept.cast("int"))).alias("at", "x"))
            .select("doc", "component", (F.col("alone") + F.col("at")).alias("before"), F.col("x.gram").alias("gram")))
    rare = tables.write(rare)
    held = rare.groupBy("gram", "component").agg(F.count("*").alias("size"))
    main = held.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                    F.count("*").alias("groups")).where("groups > 1").select("gram", "main")
    mixed = rare.join(main, "gram")
    # Every pair across groups has a document outside the n-gram's main group.
    other = mixed.where("component <> main").select(
        "gram", F.col("doc").alias("other"), F.col("component").alias("other_component"),
        F.col("before").alias("other_before"))
    # At the first n-gram that two documents share, all before it are unshared.
    early = F.expr(f"{percent} * (before + other_before) <= "
                   f"{100 - percent} * least(doc.n - before, other.n - other_before)")
    return (other.join(mixed, "gram")
            .where((F.col("component") != F.col("other_component")) & early & _may_be_similar("doc", "other", percent))
            .select(F.least("other.doc_id", "doc.doc_id").alias("a"), F.greatest("other.doc_id", "doc.doc_id").alias("b"))
            .distinct())


@contextmanager
def _filter_before_shuffle(spark: SparkSession) -> Iterator[None]:
    """Let Spark pass the ids of a join's small side to the scan of the other
    as a Bloom filter, whatever that side's size, so that texts which match
    nothing aren't shuffled."""
    setting = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "0")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str | Column = "doc_id",
                    text_col: str | Column = "text") -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document.

    Two documents link when their sets of ``words``-word n-grams have a
    Jaccard similarity of at least ``percent`` hundredths.  Words are what
    white space separates, with A-Z lower-cased; a document of fewer words
    has its whole sequence as the one n-gram.  ``component_id`` is the
    smallest id reachable by links.  Null, empty and blank texts have no
    n-grams and link with nothing.  Ids are longs without repeats; a repeated
    or null id keeps its rows, each with its own text's count.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id") if isinstance(id_col, str) else id_col.alias("doc_id"),
                       F.col(text_col).alias("text") if isinstance(text_col, str) else text_col.alias("text"))
    with WorkTables(spark, "near-duplicates") as tables:
        with WorkTables(spark, "early-grams") as early:
            full = early.write(gram_profiles(docs, words, percent))
            profiles = tables.write(full.drop("early"))
            classes = tables.write(profiles.where("n_shingles > 0").groupBy("set_key").agg(
                F.min("doc_id").alias("class_id")))
            reps = early.write(full.join(classes, (F.col("doc_id") == F.col("class_id")), "left_semi")
                               .select("doc_id", "n_shingles", "early"))
            enough = F.expr(f"repeats >= (n_shingles * {percent} + 99) div 100 div 20 + 1")
            screened = tables.write(_early_repeats(reps, early).where(enough))
        with _filter_before_shuffle(spark):
            segments = tables.write(gram_segments(docs.join(screened, "doc_id", "left_semi"), words))
        near = tables.write(similar_pairs(tables.write(_leader_pairs(segments, percent)), segments, percent))
        groups = connected_components(near, tables)
        more = similar_pairs(tables.write(_apart_pairs(segments, groups, percent, tables)), segments, percent)
        groups = connected_components(near.union(more), tables)
        of_class = classes.join(groups, F.col("class_id") == F.col("id"), "left").select(
            "set_key", F.coalesce("component", "class_id").alias("component_id"))
        return materialize(profiles.join(of_class, "set_key", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "near-duplicates")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
