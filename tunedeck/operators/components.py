"""Connected components of a graph too large for one machine.

Rounds of two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) pull every node towards the least node near it, so
that even a long chain settles in few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedeck.session import ensure_checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``m``, the least neighbour of ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the greater node to the lesser one."""
    to_least = _with_least(edges).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return to_least.unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge table (a, b) that has a neighbour
    with a greater or lesser id; the label is the least node of its component.

    Nodes that are their component's least, or have no neighbour, are left out.
    Every round is checkpointed in the shared folder, and rounds end when one
    changes nothing, never sooner.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
