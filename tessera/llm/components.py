"""Connected components of a large set of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Relinks each node's neighbours to the least id among them and itself.

    ``larger`` relinks the neighbours above the node, otherwise the node and those below.
    The least id comes from an aggregate, so a node with very many links is combined in
    every task before it is shuffled.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every id has one link at most and no linked id is itself linked to."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return not ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").take(1)


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``links(a, b)``: the least id it can reach.

    Alternates relinking to larger and to smaller neighbours until each id is linked to its
    component's least alone, which takes about as many steps as the logarithm of the longest
    chain. Each step is written to the shared folder, which keeps plans short and survives
    lost executors. A link from an id to itself, or with a null end, says nothing and is
    left out.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_settled(edges):
        edges = materialize(_star(_star(edges, larger=True), larger=False), "links")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
