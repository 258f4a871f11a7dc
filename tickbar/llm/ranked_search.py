"""Ranked lexical search: the best documents for each of many queries at once.

Queries share many terms, so their sums are planned together.  Terms that
several queries have in common are joined two by two into sets, and sets into
larger sets; each set's partial score of a document is added up once and
reused by every set and query that contains it.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbar.llm.words import ALNUM_WORDS, split_words
from tickbar.session import WorkTables, materialize

# Query terms planned and looked up at once; more queries take further scans.
BLOCK_TERMS = 20_000
# Of each query, the so many terms that most other queries have are tried in pairs.
PAIRED_TERMS = 64
# Partial scores held at once in a task: documents times term sets.
BLOCK_SCORES = 4_000_000


@dataclass
class SharedSums:
    """A plan over numbered nodes: first the terms, then one node per pair in
    ``pairs``, the sum of two earlier nodes.  A query is the sum of its nodes."""

    pairs: list[tuple[int, int]]
    queries: list[list[int]]

    def evaluate(self, terms: np.ndarray) -> np.ndarray:
        """Term scores (terms x documents) to query scores (queries x documents)."""
        n = len(terms)
        nodes = np.concatenate([terms, np.empty((len(self.pairs), terms.shape[1]), dtype=np.int64)])
        for k, (a, b) in enumerate(self.pairs):
            np.add(nodes[a], nodes[b], out=nodes[n + k])
        return np.array([nodes[q].sum(axis=0) for q in self.queries]).reshape(len(self.queries), terms.shape[1])


def share_sums(queries: list[set[int]], terms: int) -> SharedSums:
    """Repeatedly replace the pair of nodes that most queries have in common by
    a node of its own, until no two queries share a pair."""
    left = [set(q) for q in queries]
    users: dict[int, set[int]] = {}
    for k, query in enumerate(left):
        for node in query:
            users.setdefault(node, set()).add(k)
    common = Counter()
    for query in left:
        often = heapq.nlargest(PAIRED_TERMS, (t for t in query if len(users[t]) > 1), key=lambda t: (len(users[t]), t))
        common.update(combinations(sorted(often), 2))
    waiting = [(-n, pair) for pair, n in common.items() if n > 1]
    heapq.heapify(waiting)
    pairs: list[tuple[int, int]] = []
    while waiting:
        expected, (a, b) = heapq.heappop(waiting)
        both = users[a] & users[b]
        if len(both) < -expected:   # other pairs have taken some since
            if len(both) > 1:
                heapq.heappush(waiting, (-len(both), (a, b)))
            continue
        new = terms + len(pairs)
        pairs.append((a, b))
        users[a], users[b], users[new] = users[a] - both, users[b] - both, both
        beside = Counter()
        for k in both:
            left[k] -= {a, b}
            beside.update(heapq.nlargest(PAIRED_TERMS, (t for t in left[k] if len(users[t]) > 1), key=lambda t: (len(users[t]), t)))
            left[k].add(new)
        for node, n in beside.items():
            if n > 1:
                heapq.heappush(waiting, (-n, (node, new)))
    return SharedSums(pairs, [sorted(q) for q in left])


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, np.ndarray, list[set[int]]]]:
    """Ids, sorted term hashes, and each query's terms as positions among them."""
    def block(rows: list) -> tuple[list, np.ndarray, list[set[int]]]:
        own = []
        for _, words in split_words(pa.array([r[1] for r in rows], pa.string()), ALNUM_WORDS):
            own += [np.unique(words.hashes[a:z]) for a, z in zip(words.first[:-1], words.first[1:])]
        known = np.unique(np.concatenate(own))
        return [r[0] for r in rows], known, [set(np.searchsorted(known, terms).tolist()) for terms in own]

    rows, held = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        rows.append(tuple(row))
        held += len((row[1] or "").split())
        if held > BLOCK_TERMS:
            yield block(rows)
            rows, held = [], 0
    if rows:
        yield block(rows)


def term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(doc_id, text) to doc_id, n (its terms with repeats), and which of the
    ``known`` terms it holds how often: terms, times.

    Terms are compared by 64-bit hashes: a collision with a query's term takes
    some 10**15 different words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, starts, terms, times = [], [0], [], []
            for _, words in split_words(batch["text"], ALNUM_WORDS):
                near = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hits = np.flatnonzero(known[near] == words.hashes) if len(known) else np.zeros(0, dtype=np.int64)
                text = np.searchsorted(words.first, hits, side="right") - 1
                codes, n = np.unique(text * len(known) + near[hits], return_counts=True)
                sizes.append(np.diff(words.first))
                per_text = np.bincount(codes // max(len(known), 1), minlength=len(words.first) - 1)
                starts.extend((starts[-1] + np.cumsum(per_text)).tolist())
                terms.append(codes % max(len(known), 1))
                times.append(n)
            flat = [np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (sizes, terms, times)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(flat[0], pa.int64()),
                 *[pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32())) for x in flat[1:]]],
                ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


def _best(found: list[np.ndarray], most: int) -> list[np.ndarray]:
    """Of (query, score, doc_id) columns, the ``most`` best rows of each query."""
    query, score, doc_id = found
    order = np.lexsort((doc_id, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [column[order][rank < most] for column in found]


def _rank(counted: DataFrame, plan: SharedSums, weights: np.ndarray, total: int, documents: int, most: int) -> DataFrame:
    """The best documents of each query: query, score, doc_id, at most ``most`` from each task."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, dtype=np.int64)] * 3
        least = np.ones(len(plan.queries), dtype=np.int64)
        step = max(1, BLOCK_SCORES // (len(weights) + len(plan.pairs) + 1))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                length = 10 + 90 * part["n"].to_numpy() * documents // total
                times = part["times"].flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                term = part["terms"].flatten().to_numpy()
                scores = np.zeros((len(weights), len(part)), dtype=np.int64)
                scores[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                scores = plan.evaluate(scores)
                query, doc = np.nonzero(scores >= least[:, None])
                new = [query, scores[query, doc], part["doc_id"].to_numpy()[doc]]
                best = _best([np.concatenate(pair) for pair in zip(best, new)], most)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == most)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best], ["query", "score", "doc_id"])

    return counted.mapInArrow(rank, "query long, score long, doc_id long")


def ranked_search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  A term counts
    more the fewer documents hold it, and the more often this one does for its
    length.  Documents without a term of the query aren't listed, equal scores
    go by doc_id.  Rows without a doc_id count in the statistics only; each
    row of ``queries`` is ranked for itself, even where ids repeat.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", queries.schema["item_id"].dataType)])
    out = spark.createDataFrame([], T.StructType([schema["item_id"], *T.StructType.fromDDL("rank int, doc_id long, score long")]))
    with WorkTables(spark, "ranked-search") as tables:
        for ids, known, wanted in _query_blocks(queries):
            counted = tables.write(term_counts(docs, known))
            documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
            if not total:
                break
            held = np.zeros(len(known), dtype=np.int64)
            for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
                held[term] = n   # at most a block's terms
            weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)
            best = _rank(counted.where("doc_id is not null"), share_sums(wanted, len(known)), weights, total, documents, most)
            place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
            ranked = best.withColumn("rank", place).where(F.col("rank") <= most)
            names = spark.createDataFrame(list(enumerate(ids)), schema)
            out = out.union(tables.write(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")))
        return materialize(out, "ranked-search")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
