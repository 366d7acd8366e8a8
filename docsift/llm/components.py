"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.storage import stored


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself: the larger neighbours or the others.

    Minimum and join instead of a collected list: a node with very many neighbours is spread over tasks.
    """
    if upward:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(least, "a")
    if upward:
        links = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        links = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return links.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns a (a node that has an edge) and b (the smallest node of its component, itself included as (b, b)).

    ``edges`` has two long columns a and b. Alternating large-star and small-star steps turn every component into a star
    around its smallest node; each step's edges are written to shared storage, which cuts the lineage.
    """
    edges = stored(edges.where(F.col("a") != F.col("b")).distinct(), "edges")
    last = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == last:
            break
        last = state
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), "b").distinct())
