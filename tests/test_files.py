"""Raw files in splits, and files that arrive between loads."""

import json

import pytest
from tunedeck.sources.files import FileInputs, list_files, scan_files, scan_lines


@pytest.fixture
def tiny_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    old = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_lines_keep_their_numbers_across_splits(spark, tmp_path, tiny_splits):
    folder = tmp_path / "logs" / "2018"
    folder.mkdir(parents=True)
    texts = {
        "a.json": [f"line {i} {'x' * (i % 90)}" for i in range(900)], "b c.json": ["", "é", "", "last\r"], "one.json": ["y" * 5000, "z"],
    }
    for name, lines in texts.items():
        (folder / name).write_bytes("\n".join(lines).encode() + b"\n" * (name != "one.json"))
    (folder / "empty.json").write_text("")
    found = scan_lines(spark, str(tmp_path), "logs/20")
    assert spark.read.text(str(folder / "a.json")).rdd.getNumPartitions() > 20
    got = {}
    for r in found.collect():
        got.setdefault(r.src_file.replace("%20", " "), {})[r.line_no] = r.line
    assert got == {f"logs/2018/{n}": dict(enumerate(lines, 1)) for n, lines in texts.items()}
    assert scan_lines(spark, str(tmp_path), "nothing/").count() == 0 == scan_files(spark, str(tmp_path), "nothing/").count()
    assert {r.length for r in list_files(spark, str(tmp_path), "logs/").collect()} >= {11, 5002}


def test_new_files_are_found_by_folder(spark, tmp_path):
    names = [f"songs/{n}.json" for n in ("a/1", "a/2", "b/1", "b/2", "b/c/3", "d/e/1", "d/e/2", "d/f/1")]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)

    def new(*known, prefix="songs/"):
        inputs = FileInputs(spark, str(tmp_path), songs=prefix, known_songs=spark.createDataFrame([(k,) for k in known], "src_file string"))
        paths = inputs._new(prefix, inputs.known_songs)
        assert sorted(r.body for r in inputs.song_docs.collect()) == sorted(n for n in names if n.startswith(prefix) and n not in known)
        return paths and sorted(p[p.index("songs/"):] for p in paths)

    assert new() is None
    assert new("songs/a/1.json", "songs/d/f/1.json") == ["songs/a/2.json", "songs/b", "songs/d/e"]
    assert new("songs/b/1.json", prefix="songs/b") == ["songs/b/2.json", "songs/b/c"]
    assert new(*names) == []
