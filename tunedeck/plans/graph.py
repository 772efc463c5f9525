"""Graph analytics as iterative DataFrame jobs: PageRank over song transitions and
connected components of artists linked by shared listeners.

Iterations are lazy DataFrame plans; lineage is cut with reliable ``checkpoint()``
into the cluster's checkpoint folder, so a lost executor recomputes at most a
few iterations and the plan never grows without bound.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedeck.functions.text import has_user
from tunedeck.operators.components import component_labels
from tunedeck.operators.star import plays
from tunedeck.plans.sessions import numbered_transitions
from tunedeck.session import ensure_checkpoint_dir, stored


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, w); number ids keep its shuffles small.

    rank(s) = (1-d)/N + d * (sum_{u->s} rank(u) w(u,s)/out(u) + sum_{u dangling} rank(u)/N).

    Because dangling nodes spread their rank uniformly, like the teleport step,
    the solution is the normalised fixed point of x = (1-d)/N + d * M x, which has
    no dangling term: each iteration then reads the previous ranks once, so a
    chain of lazy iterations stays linear in size. Every ``check_every``
    iterations the ranks are checkpointed and the run stops once the L1 change
    since the last checkpoint is below ``tol``; one scalar sum normalises the
    result to 1.

    The total of x settles slowest, by the factor d per iteration. At the fixed
    point it is (1-d) + d * (the total of nodes with links), so each checkpoint
    scales x to hold this. The fixed point stays the same and is reached sooner.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # Nodes and links are hash-partitioned the same way (node = src) and stored, so
    # each iteration shuffles only the contributions it aggregates by destination.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        edges.select(F.col("src").alias("node"), F.lit(True).alias("leads"))
        .union(edges.select("dst", F.lit(False)))
        .groupBy("node")
        .agg(F.max("leads").alias("leads"))
        .repartition(parts, "node")
        .checkpoint()
    )
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src")
        .checkpoint()
    )
    base = (1.0 - damping) / n

    def balanced(ranks: DataFrame) -> DataFrame:
        total, leading = ranks.agg(F.sum("rank"), F.coalesce(F.sum(F.when(F.col("leads"), F.col("rank"))), F.lit(0.0))).first()
        return ranks.withColumn("rank", F.col("rank") * F.lit((1.0 - damping) / (total - damping * leading)))

    ranks = last = balanced(nodes.withColumn("rank", F.lit(1.0 / n)))
    for i in itertools.count(1):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        ranks = nodes.join(contrib, "node", "left").select(
            "node", "leads", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")
        )
        if i % check_every == 0:
            ranks = balanced(ranks.checkpoint())
            delta = (
                ranks.join(last.select("node", F.col("rank").alias("old")), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d"))
                .collect()[0]["d"]
            )
            last = ranks
            if delta is None or delta < tol:
                break
    total = ranks.agg(F.sum("rank").alias("t")).collect()[0]["t"]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def song_graph_rank(play_log: DataFrame) -> DataFrame:
    """Stationary visit probability of songs in the graph of next-song transitions."""
    steps, songs = numbered_transitions(play_log)
    ranks = pagerank(steps.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))
    return songs.join(ranks, F.col("song_no") == F.col("node")).select("artist", "song", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id reachable from it.

    ``nodes`` has ``node``; ``edges`` has (a, b), taken as undirected.
    """
    labels = component_labels(edges.select("a", "b"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def artist_links(play_log: DataFrame, min_shared: int = 3, hubs: int = 64) -> DataFrame:
    """Artist pairs (a, b) with at least ``min_shared`` common listeners, enough of
    them to connect what all such pairs connect.

    The ``hubs`` most heard artists are compared with every artist first. Most
    artists end up in one component that way, and pairs inside it can change
    nothing, so only pairs with an artist outside it are counted after that.
    The number of hubs changes the work, never the components.
    """
    p = plays(play_log).where(F.col("artist").isNotNull() & has_user("userid"))
    heard = stored(p.select("userid", "artist").distinct(), "heard")
    reach = heard.groupBy("artist").agg(F.count("*").alias("listeners")).where(F.col("listeners") >= min_shared)
    heard = heard.join(reach, "artist", "left_semi")

    def links_of(artists: DataFrame) -> DataFrame:
        a = heard.join(artists, "artist", "left_semi").select("userid", F.col("artist").alias("a"))
        pairs = a.join(heard.select("userid", F.col("artist").alias("b")), "userid").where("a <> b")
        return pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_shared).select("a", "b")

    near = stored(links_of(reach.orderBy(F.desc("listeners"), "artist").limit(hubs)), "hub-links")
    labels = connected_components(reach.select(F.col("artist").alias("node")), near)
    largest = labels.groupBy("label").agg(F.count("*").alias("artists")).orderBy(F.desc("artists"), "label").limit(1)
    outside = labels.join(largest, "label", "left_anti").select(F.col("node").alias("artist"))
    return near.unionByName(links_of(outside))


def artist_listener_components(play_log: DataFrame, min_shared: int = 3, hubs: int = 64) -> DataFrame:
    """Communities of artists linked by at least ``min_shared`` common listeners.

    Every artist with plays appears once: component is the least artist text of
    its component and component_size its number of artists.
    """
    artists = plays(play_log).where(F.col("artist").isNotNull()).select(F.col("artist").alias("node")).distinct()
    edges = artist_links(play_log, min_shared, hubs)
    labels = connected_components(artists, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("artist"), F.col("label").alias("component"), "component_size"
    )
