"""Merkle manifests: one digest for a whole dataset, and a short proof for every row of it.

The rows of a group form a tree of their own: sorted leaves, every ``FANOUT``
consecutive nodes hashed into one until one is left. The groups' roots are the
leaves of a last tree, whose root stands for the dataset.

A part holds 256 consecutive leaves of a group and hashes its own subtree. The
levels above come from a butterfly exchange: round by round, parts at the same
place in up to sixteen neighbouring subtrees swap the subtrees' digests, and each
hashes the common ancestor itself. A part thereby gathers all digests beside its
path to the root on the way up, so nothing has to travel down again, and a row
of any group, however large, is dealt by its place and not by its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedeck.session import stored
from tunedeck.sources.inputs import read_input

FANOUT = 16
PART = FANOUT * FANOUT
_PATH = "array<struct<before:string,after:string>>"


def fields_digest(*fields: Column) -> Column:
    """SHA-256 of fields: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def fold(path: Column, leaf: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``_at``, a row's place in its ``_tree`` from 0, and ``_size``, the tree's leaves.

    Rows are stored in order, and places follow from counts per stored piece, so
    that no task has to hold a whole tree.
    """
    in_order = rows.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    in_order = stored(in_order.withColumn("_row", F.monotonically_increasing_id()), "merkle-leaves")
    in_order = in_order.withColumn("_piece", F.shiftright("_row", 33))
    pieces = in_order.groupBy("_tree", "_piece").agg(F.min("_row").alias("_first"), F.count("*").alias("_held"))
    tree = Window.partitionBy("_tree")
    before = tree.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    places = pieces.select(
        "_tree", "_piece", (F.coalesce(F.sum("_held").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_held").over(tree).alias("_size"),
    )
    return in_order.join(places, ["_tree", "_piece"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_row", "_piece", "_shift")


def _beside(digests: Column, at: Column) -> Column:
    """The digests before and after one place of a run, each side joined."""
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.size(digests)), "").alias("after"),
    )


def _climb(nodes: DataFrame) -> DataFrame:
    """Takes (_tree, _part from 0, _parts, node, ...) to each tree's root.

    ``node`` becomes the root, and ``path`` lists the digests beside the way there.
    """
    nodes = nodes.withColumn("path", F.array().cast(_PATH))
    widest = nodes.agg(F.max("_parts")).first()[0] or 0
    stride = 1
    while stride < widest:
        own, count = F.floor(F.col("_part") / stride), F.ceil(F.col("_parts") / stride)
        place = F.col("_part") % stride
        # The last subtree may have fewer parts than its neighbours: they then answer for several places.
        alone = (own == count - 1) & (own % FANOUT == 0)
        answers = F.when(alone, F.lit(stride)).otherwise(F.least(F.col("_parts") - own * stride, F.lit(stride)))
        sent = nodes.withColumn("_place", F.explode(F.sequence(place, F.lit(stride - 1).cast("long"), answers.cast("long"))))
        sent = sent.withColumn("path", F.when(F.col("_place") == place, F.col("path")))
        swap = Window.partitionBy("_tree", F.floor(own / FANOUT), "_place")
        met = sent.withColumn("_met", F.array_sort(F.collect_list(F.struct(own.alias("own"), "node")).over(swap)))
        met = met.where(F.col("_place") == place).withColumn("_level", _beside(F.col("_met.node"), (own % FANOUT).cast("int")))
        joined = F.sha2(F.concat("_level.before", "node", "_level.after"), 256)
        nodes = met.withColumns({
            "node": F.when(count > 1, joined).otherwise(F.col("node")),
            "path": F.when(count > 1, F.array_append("path", F.col("_level"))).otherwise(F.col("path")),
        }).drop("_place", "_met", "_level")
        stride *= FANOUT
    return nodes


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to every row.

    ``leaf`` names the column with a row's digest. Leaves of a group ascend by
    ``order`` (nulls first), equal ones by digest, so repeated rows are leaves of
    their own. Groups follow their names, bytewise, null first. ``path`` lists the
    digests before and after the row's own node, from its run up to the root; it
    is empty for the only row of a dataset. Columns already called subroot, root
    or path are replaced, all others stay. No rows give no rows. Wide columns are
    better left out beforehand, since rows are stored and dealt anew.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-")).alias("_tree"),
        F.col(order).alias("_order"), F.col(leaf).alias("_leaf"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_kept"),
    )
    leaves = _numbered(leaves, ["_order", "_leaf"])

    part, run = F.floor(F.col("_at") / PART).alias("_part"), F.floor(F.col("_at") / FANOUT).alias("_run")
    runs = leaves.select("_tree", "_size", part, run, F.struct("_at", "_leaf", "_kept").alias("_l")).repartition("_tree", "_part")
    runs = runs.groupBy("_tree", "_part", "_size", "_run").agg(F.array_sort(F.collect_list("_l"), _by("_at")).alias("leaves"))
    run_node = F.when(F.col("_size") > 1, F.sha2(F.array_join("leaves._leaf", ""), 256)).otherwise(F.col("leaves")[0]["_leaf"])
    parts = runs.withColumn("node", run_node).groupBy("_tree", "_part", "_size").agg(
        F.array_sort(F.collect_list(F.struct("_run", "node", "leaves")), _by("_run")).alias("runs")
    )
    part_node = F.when(F.col("_size") > FANOUT, F.sha2(F.array_join("runs.node", ""), 256)).otherwise(F.col("runs")[0]["node"])
    parts = stored(parts.withColumn("node", part_node).withColumn("_parts", F.ceil(F.col("_size") / PART)), "merkle-parts")

    climbed = stored(_climb(parts.select("_tree", "_part", "_parts", "node")), "merkle-paths")
    groups = climbed.where("_part = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "node")
    groups = _numbered(groups, ["_group"]).withColumnsRenamed({"_at": "_part", "_size": "_parts"})
    top = _climb(groups).select(F.col("_group").alias("_tree"), F.col("node").alias("root"), F.col("path").alias("_top"))
    above = climbed.join(top, "_tree").select(
        "_tree", "_part", F.col("node").alias("subroot"), "root", F.concat("path", "_top").alias("_above")
    )

    sided = F.transform("runs", lambda r, i: F.struct(r["leaves"].alias("leaves"), _beside(F.col("runs.node"), i).alias("beside")))
    opened = parts.join(above, ["_tree", "_part"]).select("_size", "subroot", "root", "_above", F.inline(sided))
    opened = opened.select("_size", "subroot", "root", "_above", "leaves", "beside", F.posexplode("leaves").alias("_i", "_l"))
    nothing = F.array().cast(_PATH)
    path = F.concat(
        F.when(F.col("_size") > 1, F.array(_beside(F.col("leaves._leaf"), F.col("_i")))).otherwise(nothing),
        F.when(F.col("_size") > FANOUT, F.array("beside")).otherwise(nothing),
        "_above",
    )
    return opened.select("_l._kept.*", "subroot", "root", path.alias("path"))


def _by(field: str):
    """Orders structs by one field of theirs that never repeats."""
    return lambda a, b: F.when(a[field] < b[field], -1).otherwise(1)


def tamper_report(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of the texts lost their capitals."""
    docs = read_input(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(altered, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", fields_digest(*fields, F.col("text")).alias("leaf"), fields_digest(*fields, text).alias("_seen")
    )
    return (
        merkle_manifest(leaves, "source", "doc_id", "leaf")
        .select(
            "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
            fold(F.col("path"), F.col("_seen")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
