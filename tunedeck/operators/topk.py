"""Top-k within groups.

``row_number() <= k`` over a per-group window lets Spark insert a partial
window-group limit before the shuffle, so each map task forwards at most k rows
per group it saw. Inputs here are already aggregated (one row per group and
item), so a group's window never holds more rows than it has distinct items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first k rows of each group in ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
