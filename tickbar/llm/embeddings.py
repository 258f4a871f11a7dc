"""Near-duplicate vectors: pairs with a high cosine, without all pairs.

Each vector is turned at random and reduced to a binary code: the signs of its
components, with one correction factor.  Slices of such codes are the buckets
in which vectors meet.  Similar vectors differ in few signs, so the number of
slices follows from how many of the links may be missed.

Inside a bucket, code and factor of one vector give an unbiased estimate of
its inner product with another, and a bound on the error; only pairs for which
the bound reaches the threshold are computed exactly.  Equal vectors are
compared as one.  A task counts its links and reports one tree of them, never
the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.components import connected_components
from tickbar.session import WorkTables, materialize

CELL = 1_000            # vectors that a bucket holds if they are spread evenly
BLOCK = 2_000           # vectors on each side of one task's comparison
MISSED = 0.001          # chance that a pair right at the threshold never meets


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the rows that have a direction, and their vectors
    scaled to one."""
    found: dict[int, tuple[list, list]] = {}
    for k, row in enumerate(vectors.to_pylist()):
        if row and None not in row:
            vector = np.array(row, dtype=np.float64)
            scale = np.abs(vector).max()
            if 0 < scale < np.inf:
                rows, kept = found.setdefault(len(row), ([], []))
                rows.append(k)
                kept.append(vector / scale)
    for rows, kept in found.values():
        kept = np.array(kept)
        yield np.array(rows), kept / np.linalg.norm(kept, axis=1, keepdims=True)


def rotations(size: int, bits: int) -> np.ndarray:
    """Random rotations side by side, the same in every run, with at least
    ``bits`` columns."""
    rng = np.random.default_rng(7)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(max(1, -(-bits // size)))])


def slices_for(vectors: int, cosine: float) -> tuple[int, int]:
    """How many slices of how many bits: buckets of about CELL vectors, and a
    pair with this cosine agrees in at least one slice but for a chance of MISSED."""
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / CELL)))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return (1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))), bits


def maybe_similar(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``codes``, row of ``others``) that may have the cosine.
    ``codes`` are packed signs, ``factors`` their inner products with the
    vectors that they stand for."""
    size = others.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = signs @ (others / np.sqrt(size)).astype(np.float32).T / factors[:, None]
    error = np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors * np.sqrt(1 - cosine ** 2)
    return np.nonzero(estimate >= (cosine - error - 1e-5)[:, None])


def _link_tree(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids linked by pairs to (id, smallest id reachable in these pairs)."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[:len(a)], at[len(a):], np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return ids, ids[label]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vectors`` (vec_id, embedding) to one row each: vec_id, n_links (other
    vectors found with at least the cosine), component_id (smallest id
    reachable by links) and kept (whether that is the vector itself).

    Up to CELL vectors are all compared; beyond that, a link is missed with a
    chance of at most MISSED.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, and vectors of different lengths
    not with each other.  Rows that share a vec_id count as one vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = vectors.where("size(embedding) > 0")
    count, bits = slices_for(usable.count(), cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for rows, units in unit_vectors(part["embedding"]):
                    size = units.shape[1]
                    if size not in turns:
                        turns[size] = rotations(size, count * bits)
                    turned = units @ turns[size]
                    signs = turned >= 0
                    keys = signs[:, :count * bits].reshape(len(rows), count, bits) @ (1 << np.arange(bits))
                    turned = turned[:, :size]
                    yield pa.RecordBatch.from_arrays(
                        [part["vec_id"].take(pa.array(rows)),
                         pa.array([hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units], pa.binary()),
                         pa.array([t.tobytes() for t in turned], pa.binary()),
                         pa.array([c.tobytes() for c in np.packbits(signs[:, :size], axis=1)], pa.binary()),
                         pa.array(np.abs(turned).sum(axis=1) / np.sqrt(size)), pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64()))],
                        ["vec_id", "same", "turned", "code", "factor", "keys"])

    def compare(group: pa.Table) -> pa.Table:
        def matrix(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(group[name].to_pylist()), dtype=kind).reshape(len(group), -1)

        ids, copies, part, factors = (group[name].to_numpy() for name in ("id", "copies", "part", "factor"))
        turned, codes, keys = matrix("turned", np.float64), matrix("code", np.uint8), np.array(group["keys"].to_pylist())
        row, column, slice_ = (group[name][0].as_py() for name in ("row", "column", "slice"))
        left, right = np.flatnonzero(part == row), np.flatnonzero(part == column)
        a, b = maybe_similar(codes[left], factors[left], turned[right], cosine)
        a, b = left[a], right[b]
        new = a < b if row == column else np.ones(len(a), dtype=bool)
        for earlier in range(slice_):          # a pair counts in the first slice in which it meets
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        exact = np.concatenate([np.einsum("ij,ij->i", turned[a[k:k + 50_000]], turned[b[k:k + 50_000]])
                                for k in range(0, len(a), 50_000)] or [np.zeros(0)])
        a, b = a[exact >= cosine], b[exact >= cosine]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        nodes, roots = _link_tree(ids[a], ids[b])
        return pa.table({"id": np.concatenate([ids[linked], nodes]),
                         "n_links": np.concatenate([links[linked], np.zeros(len(nodes))]).astype(np.int64),
                         "root": np.concatenate([ids[linked], roots])})

    with WorkTables(vectors.sparkSession, "near-duplicate-vectors") as tables:
        placed = tables.write(usable.where("vec_id is not null").mapInArrow(
            place, "vec_id long, same binary, turned binary, code binary, factor double, keys array<long>"))
        distinct = tables.write(placed.groupBy("same").agg(
            F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"),
            *[F.any_value(c).alias(c) for c in ("turned", "code", "factor", "keys")]))
        bucket = ["size", "slice", "key"]
        met = distinct.select("id", F.length("turned").alias("size"), F.posexplode("keys").alias("slice", "key"))
        crowded = met.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
        # A crowded bucket is cut into parts, and every two parts meet in one task.
        parts = F.coalesce("parts", F.lit(1))
        dealt = (distinct.select("*", F.length("turned").alias("size"), F.posexplode("keys").alias("slice", "key"))
                 .join(crowded, bucket, "left")
                 .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
                 .select("id", "copies", "turned", "code", "factor", "keys", "part", *bucket,
                         F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column")))
        links = tables.write(dealt.groupBy(*bucket, "row", "column").applyInArrow(compare, "id long, n_links long, root long"))
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), tables)
        found = (distinct.select("same", F.col("id").alias("first"), "copies")
                 .join(links.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n")), "first", "left")
                 .join(groups.withColumnRenamed("id", "first"), "first", "left")
                 .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                         F.coalesce("component", "first").alias("component")))
        members = placed.select("vec_id", "same").join(found, "same").groupBy("vec_id").agg(
            F.max("n").alias("n_links"), F.min("component").alias("component"))
        component = F.coalesce("component", "vec_id")
        return materialize(
            vectors.select("vec_id").join(members, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")), "near-duplicate-vectors")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
