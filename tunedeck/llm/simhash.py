"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Distinct fingerprints are packed into tiles of equal population count. Two
fingerprints differ in at least as many bits as their counts do, so tile pairs
whose counts lie further apart than the radius are never formed; all others are
compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.operators.components import component_labels
from tunedeck.session import ensure_checkpoint_dir, ship_package
from tunedeck.sources.inputs import read_input

SEED = 42
TILE_ROWS = 65_536
_ROWS, _COLUMNS, _PENDING = 32, 8192, 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time. A text shorter than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], SEED) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())], "<u8"
    )
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i : i + 4096].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of nodes a[i] and b[i]; ``root`` maps every node to its set's first node."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while not np.array_equal(root, up := root[root]):
            root = up


def tile_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that lie within ``radius`` bits.

    Each tile holds unsigned 64-bit fingerprints of one population count; b is
    None to compare a with itself. Returned are positions in the joined tiles,
    one link per node at most, with the same connected components as all pairs.
    """
    half = lambda x: np.bitwise_count(x >> np.uint64(32)).astype(np.int64)
    order_a = np.argsort(half(a), kind="stable")
    order_b = order_a if b is None else np.argsort(half(b), kind="stable")
    left, right = a[order_a], (a if b is None else b)[order_b]
    shift = 0 if b is None else len(a)
    upper_a, upper_b = half(left), half(right)
    total_a, total_b = int(np.bitwise_count(left[0])), int(np.bitwise_count(right[0]))
    root, found = np.arange(len(a) + (0 if b is None else len(b))), []
    for upper in np.unique(upper_a).tolist():
        # Both halves' counts together must not differ by more than the radius either.
        near = [v for v in range(33) if abs(v - upper) + abs((total_b - v) - (total_a - upper)) <= radius]
        if not near:
            continue
        first, last = np.searchsorted(upper_b, [near[0], near[-1] + 1]).tolist()
        begin, end = np.searchsorted(upper_a, [upper, upper + 1]).tolist()
        for i in range(begin, end, _ROWS):
            rows = left[i : min(i + _ROWS, end), None]
            for j in range(first if b is not None else max(first, i), last, _COLUMNS):
                columns = right[None, j : min(j + _COLUMNS, last)]
                hit = np.flatnonzero(np.bitwise_count(rows ^ columns) <= radius)
                if len(hit):
                    r, c = np.divmod(hit, columns.shape[1])
                    found.append((order_a[i + r], order_b[j + c] + shift))
                    if sum(len(x) for x, _ in found) > _PENDING:
                        root, found = _merge(root, *map(np.concatenate, zip(*found))), []
    if found:
        root = _merge(root, *map(np.concatenate, zip(*found)))
    child = np.flatnonzero(root != np.arange(len(root)))
    return child, root[child]


def _tile_pairs(classes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Pairs of tiles of distinct fingerprints (fp) whose population counts differ by at most ``radius``."""
    spark = classes.sparkSession
    counted = classes.withColumn("pop", F.bit_count("fp"))
    sizes = counted.groupBy("pop").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (
        counted.join(F.broadcast(sizes), "pop")  # at most 65 rows
        .groupBy("pop", F.pmod(F.xxhash64("fp"), F.col("tiles")).alias("tile"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    names = ("pop", "tile", "fps")
    a = tiles.select(*(F.col(c).alias(f"{c}_a") for c in names), F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("apart"))
    a = a.withColumn("pop_b", F.col("pop_a") + F.col("apart"))
    b = tiles.select(*(F.col(c).alias(f"{c}_b") for c in names))
    pairs = a.join(b, "pop_b").where("apart > 0 or tile_a <= tile_b")
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(spread, "pop_a", "tile_a", "pop_b", "tile_b").select(
        (F.expr("apart = 0 and tile_a = tile_b")).alias("same"), "fps_a", "fps_b"
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``radius`` bits apart.

    Takes (doc_id, text) and returns doc_id, fp (the fingerprint as a long) and
    component_id, the least doc_id that links lead to, or null if none there has
    one. Links join fingerprints, so null and repeated ids do not disturb them.
    Documents with equal fingerprints are compared once. Null and empty texts have
    fingerprint 0 and link like any other. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                same, *columns = (batch.column(c)[i] for c in range(3))
                fps_a, fps_b = (c.values.to_numpy() for c in columns)
                same = same.as_py()
                fps = fps_a if same else np.concatenate([fps_a, fps_b])
                a, b = tile_links(fps_a.view("<u8"), None if same else fps_b.view("<u8"), radius)
                yield pa.RecordBatch.from_arrays([pa.array(fps[a]), pa.array(fps[b])], names=["a", "b"])

    prints = docs.select("doc_id", simhash("text").alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    links = _tile_pairs(classes, radius, tile_rows).mapInArrow(compare, "a long, b long")
    labels = component_labels(links).withColumnRenamed("node", "fp")
    members = classes.join(labels, "fp", "left").select("fp", "id", F.coalesce("label", "fp").alias("label"))
    groups = members.join(members.groupBy("label").agg(F.min("id").alias("component_id")), "label").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: four-word shingles, four bits."""
    groups = simhash_groups(read_input(spark, folder, "documents"), 4, 4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
