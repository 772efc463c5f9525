"""Ordered operations within groups (previous row, running sums) that stay bounded
per task even when one group holds a large share of all rows.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to one
task; with one account holding several percent of a 100 TB log that task would
sort terabytes. Here each group is cut into chunks by a coarse, order-compatible
key (the hour of the event by default): windows run per (group, chunk), and a
small per-chunk summary, at most one row per group and chunk, carries values
across chunk boundaries. The only unbounded-looking window is over that summary,
whose size per group is bounded by the number of chunks in the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def hour_chunk(ts_ms: str = "ts") -> Column:
    """Chunk key for rows ordered by an epoch-millisecond column: its hour number."""
    return F.floor(F.col(ts_ms) / F.lit(HOUR_MS))


def _join_keys(by: Sequence[str]) -> list[str]:
    return [*by, "_chunk"]


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    chunk: Column | None = None,
    prefix: str = "prev_",
    keep_chunk: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each c in ``cols``: its value on the previous row of
    the row's group, in ``order`` (ascending), or null on a group's first row.

    ``chunk`` must never decrease along ``order`` within a group (default: hour of
    ``order[0]`` as epoch ms). Ties in ``order`` are broken by ``cols`` so that the
    in-chunk order and the cross-chunk summary agree; fully identical rows are
    interchangeable. With ``keep_chunk`` the result keeps ``_chunk`` and stays
    partitioned by (group, chunk), so a following per-chunk step needs no shuffle.

    The chunk summary (last row per group and chunk) is aggregated from the input
    rows with map-side combining; when only the first order column is carried it
    is a plain hash ``max``.
    """
    chunk = hour_chunk(order[0]) if chunk is None else chunk
    sort_cols = list(dict.fromkeys([*order, *cols]))
    base = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(*sort_cols)
    inner = base.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        inner = inner.withColumn(prefix + c, F.lag(c).over(w))
    if list(cols) == [order[0]]:
        last_value = F.struct(F.max(order[0]).alias(order[0]))
    else:
        last_value = F.max(F.struct(*sort_cols))
    last = base.groupBy(*by, "_chunk").agg(last_value.alias("_last"))
    wc = Window.partitionBy(*by).orderBy("_chunk")
    carried = last.select(*by, "_chunk", F.lag("_last").over(wc).alias("_carry"))
    out = inner.join(carried, _join_keys(by), "left")
    for c in cols:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_pos") == 1, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)),
        )
    out = out.drop("_pos", "_carry")
    return out if keep_chunk else out.drop("_chunk")
