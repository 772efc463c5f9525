"""Approximate answers with stated error: distinct listeners per artist from
HyperLogLog++ sketches, and heavy-hitter songs.

Both are mergeable aggregates: each executor builds partial sketches or counts
for its rows and only those cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedeck.functions.text import has_user
from tunedeck.operators.star import plays


def approx_artist_listeners(play_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per artist with relative standard deviation ``rsd``.

    With rsd = 0.01 the stated bound of 5% (+1) is five standard deviations.
    """
    return (
        plays(play_log)
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.approx_count_distinct(F.when(has_user("userid"), F.col("userid")), rsd).alias(
                "listeners_approx"
            )
        )
    )


def approx_heavy_hitter_songs(play_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs taking at least ``share`` of all plays.

    Per-song counts are combined map-side, so the result is exact (zero error,
    inside any stated bound) at the cost of one row per song in the shuffle; the
    total is a single scalar aggregate.
    """
    p = plays(play_log)
    total = p.count()
    return (
        p.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .groupBy("artist", "song")
        .agg(F.count(F.lit(1)).alias("plays_approx"))
        .where(F.col("plays_approx") >= F.lit(share * total))
    )
