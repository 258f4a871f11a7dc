"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.session import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``links`` (a, b: long, in either direction, repeats allowed) to one row
    (id, component) per linked id, component being the smallest id reachable.
    Ids without a link to another id get no row.

    Alternates two steps that hang every vertex on a smaller neighbour until
    each component is a star around its smallest id.  The number of rounds
    grows with the logarithm of the longest chain, no vertex's neighbours are
    ever gathered in one place, and only two totals reach the driver.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        stars = tables.write(_to_smallest_below(_to_smallest_around(stars)))
        totals = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if totals == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = totals


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex on the smallest vertex around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Hang a vertex and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", "m")).distinct()
