"""Exact top-k inner-product search with vector-approximation files.

Vectors are packed into blocks that keep two forms: one-byte grid cells per
component, and the exact integers in the narrowest type that holds them. A search scans the cells, which bound every
score from both sides, then reads exact vectors in the order of their upper
bounds until no unread one can enter the best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

SCALE = 1024
BLOCK_ROWS = 2048
_BLOCK = "dims int, ids binary, low long, width long, cells binary, vectors binary, type string"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs rows (id, vector) into blocks of vectors of one length."""
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        lengths = np.diff(vectors.offsets.to_numpy())
        starts, values = vectors.offsets.to_numpy()[:-1], vectors.values.to_numpy()
        for dims in np.unique(lengths).tolist():
            of_length = np.flatnonzero(lengths == dims)
            for i in range(0, len(of_length), BLOCK_ROWS):
                rows = of_length[i : i + BLOCK_ROWS]
                exact = values[starts[rows][:, None] + np.arange(dims)] if dims else np.zeros((len(rows), 0), np.int64)
                low = int(exact.min(initial=0))
                width = (int(exact.max(initial=0)) - low) // 256 + 1
                cells = ((exact - low) // width).astype(np.uint8)
                high = int(exact.max(initial=0))
                narrowest = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
                block = [dims, ids[rows].tobytes(), low, width, cells.tobytes(), exact.astype(narrowest).tobytes(), narrowest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(block, (pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.string()))],
                    names=[c.split()[0] for c in _BLOCK.split(", ")],
                )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_block(
    query_id: int, query: np.ndarray, middle: np.ndarray, reach: tuple[float, float], ids: np.ndarray,
    vectors: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The best k (scores, ids) after one more block.

    ``middle`` holds the scores of the cells' low corners; a true score lies
    between middle + reach[0] and middle + reach[1].
    """
    others = ids != query_id
    floor = -np.inf
    if len(best[0]) == k:
        floor = best[0][-1]
    if others.sum() > k:
        floor = max(floor, np.partition(middle[others], -k)[-k] + reach[0])
    near = np.flatnonzero(others & (middle + reach[1] >= floor))
    near = near[np.argsort(-middle[near], kind="stable")]
    at, step = 0, 4 * k
    while at < len(near):
        if len(best[0]) == k and middle[near[at]] + reach[1] < best[0][-1]:
            break
        rows = near[at : at + step]
        best = _best(np.append(best[0], vectors[rows] @ query), np.append(best[1], ids[rows]), k)
        at, step = at + step, step * 2
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for every query, ties to the smaller id.

    Both take (vec_id, vector) with integer components. A query is never its own
    answer, and only vectors of its own length are candidates. Returns query_id,
    rank from 1, vec_id and score. Query blocks meet each slice of the vectors in
    one task, which keeps only k rows per query. Both sides are shuffled there: query
    blocks are copied once per slice, too much to pass through the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    blocks = vectors.select("vec_id", "vector").mapInArrow(_pack, _BLOCK)
    blocks = blocks.withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)))
    asked = queries.select("vec_id", "vector").repartition("vec_id").mapInArrow(_pack, _BLOCK)
    asked = asked.select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("type").alias("query_type"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_for, wanted, best = None, np.empty(0, np.int64), []

        def answers() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(wanted, [len(ids) for _, ids in best])),
                    pa.array(np.concatenate([ids for _, ids in best])),
                    pa.array(np.concatenate([scores for scores, _ in best])),
                ],
                names=["query_id", "vec_id", "score"],
            )

        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row] for name in batch.schema.names}
                if r["query_ids"].as_buffer().to_pybytes() != asked_for:
                    if len(wanted):
                        yield answers()
                    asked_for = r["query_ids"].as_buffer().to_pybytes()
                    wanted = np.frombuffer(asked_for, "<i8")
                    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
                    query_rows = np.frombuffer(r["queries"].as_buffer(), r["query_type"].as_py()).reshape(len(wanted), -1).astype(np.int64)
                ids, low, width = np.frombuffer(r["ids"].as_buffer(), "<i8"), r["low"].as_py(), r["width"].as_py()
                exact = np.frombuffer(r["vectors"].as_buffer(), r["type"].as_py()).reshape(len(ids), -1)
                cells = np.frombuffer(r["cells"].as_buffer(), np.uint8).reshape(len(ids), -1)
                wide = query_rows.astype(np.float64)
                corner = (cells.astype(np.float64) @ wide.T) * width + low * wide.sum(axis=1)
                lower, upper = np.minimum(wide, 0).sum(axis=1) * (width - 1), np.maximum(wide, 0).sum(axis=1) * (width - 1)
                for q, query_id in enumerate(wanted.tolist()):
                    best[q] = search_block(query_id, query_rows[q], corner[:, q], (lower[q], upper[q]), ids, exact, best[q], k)
        if len(wanted):
            yield answers()

    pairs = asked.hint("merge").join(blocks, ["slice", "dims"])
    found = pairs.select("query_ids", "queries", "query_type", *names[1:]).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(1024 x); vectors that are null or hold a null,
    NaN or infinite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = integer_vectors(read_input(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)
