"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstat.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger neighbours (large) or smaller ones and itself (small) below its smallest neighbour."""
    if large:
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if large:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two long columns) to the smallest node it is connected with.

    Returns ``node`` and ``component``; edges from a node to itself say nothing and are ignored, so
    a node in no other edge is left out.  Null nodes are ignored.  Each round stores its edges in
    the shared checkpoint folder; the rounds grow with the logarithm of the longest chain.
    """
    edges = cut_lineage(edges.toDF("a", "b").filter("a != b").distinct())
    before = None
    while True:
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
        # A distinct edge set is fixed once its size and checksum stay the same.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now


def name_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Name each class by the smallest id that it is connected with.

    ``members`` has a row (class, id) per item, ``edges`` connect classes.  Returns ``class`` and ``component_id``, which is null only if no
    connected item has an id, and ``group_class``, the smallest class it is connected with.
    """
    labels = components(edges)
    classes = members.toDF("class", "id").groupBy("class").agg(F.min("id").alias("least"))
    classes = classes.join(labels, classes["class"] == labels.node, "left").select("class", "least", F.coalesce("component", "class").alias("label"))
    smallest = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    return classes.join(smallest, "label").select("class", "component_id", F.col("label").alias("group_class"))
