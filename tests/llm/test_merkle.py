import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tunedeck.llm.merkle import fields_digest, fold, merkle_manifest, proof_digest, tamper_report


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _digest(*fields):
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _proofs(leaves):
    """The root of a list of leaves, and per leaf the digests beside its path."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            proofs[i] += level[first:place] + level[place + 1 : first + 16]
            at[i] = place // 16
        level = [_hash(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def _expected(groups):
    """{group: leaves in order} to [(leaf, subroot, root, proof)] for every leaf."""
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: _proofs(groups[g]) for g in names}
    root, above = _proofs([below[g][0] for g in names])
    return [
        (leaf, below[g][0], root, _hash(*proof, *above[i]))
        for i, g in enumerate(names) for leaf, proof in zip(groups[g], below[g][1])
    ]


@pytest.mark.parametrize("sizes", [{"hot": 8500, None: 17, "": 1, "é": 300, "z": 256, "a=b": 16}, {"one": 1}, {f"s{i}": 1 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i, g, f"x{i}", "other") for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, g string, leaf string, root string").repartition(5)
    found = merkle_manifest(frame.withColumn("leaf", F.sha2("leaf", 256)), "g", "id", "leaf")
    assert found.columns == ["id", "g", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("path"), F.col("leaf")).alias("again")).collect()
    assert all(r.again == r.root for r in got)
    groups = {g: [_hash(f"x{i}") for i in range(n)] for g, n in sizes.items()}
    assert sorted(tuple(r)[:4] for r in got) == sorted(_expected(groups))


def test_null_and_repeated_ids(spark):
    rows = [(None, "g", "b"), (None, "g", "a"), (1, "g", "c"), (1, "g", "c"), (0, "g", "d")]
    found = merkle_manifest(spark.createDataFrame(rows, "id long, g string, leaf string"), "g", "id", "leaf").select("leaf", "subroot", "root", proof_digest(F.col("path")))
    assert sorted(map(tuple, found.collect())) == sorted(_expected({"g": ["a", "b", "d", "c", "c"]}))
    assert merkle_manifest(spark.createDataFrame([], "id long, g string, leaf string"), "g", "id", "leaf").count() == 0


def test_report_finds_altered_texts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.source, []).append(_digest(r.doc_id, r.source, r.lang, r.n_chars, r.text))
    got = {r.doc_id: r for r in tamper_report(spark, small).collect()}
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got.values()) == sorted(_expected(groups))
    for r in rows:
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in r.text or "")
        assert got[r.doc_id].verified is not altered


def test_fields_are_told_apart(spark):
    frame = spark.createDataFrame([("-", None, "ü"), (None, "-", "ü"), ("", "a", "b"), ("a", "", "b")], "a string, b string, c string")
    got = [r[0] for r in frame.select(fields_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [_digest("-", None, "ü"), _digest(None, "-", "ü"), _digest("", "a", "b"), _digest("a", "", "b")]
