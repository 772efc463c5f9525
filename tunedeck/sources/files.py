"""Raw text files found by path prefix, in any file system that Spark reads.

A prefix selects every file at any depth whose path starts with it, and may end
inside a name: ``log_data/2018/1`` selects October to December. Folders are not
``key=value`` partitions, so files are looked up recursively. A prefix that
selects no file gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunedeck.session import stored


def _found(spark: SparkSession, format: str, paths: str | list[str], schema: str, **options: str) -> DataFrame:
    """Files at these paths or under a pattern, or no rows if there is none."""
    try:
        if paths:
            return spark.read.format(format).options(recursiveFileLookup="true", **options).load(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], f"{schema}, _metadata struct<file_path:string,file_block_start:bigint>")


def _below(root: str, path: Column) -> Column:
    """The part of a path below ``root``, whatever scheme and host either names."""
    return F.regexp_replace(path, "^.*?\\Q" + re.sub("^[a-z0-9]+:/*", "/", root.rstrip("/")) + "\\E/", "")


def _selected(root: str, prefix: str) -> str:
    """The folder that a prefix names, which Spark lists as one, or a pattern if it ends inside a name.

    As anywhere in a folder, hidden files and folders are left out.
    """
    return f"{root.rstrip('/')}/{prefix}" + ("" if prefix.endswith("/") else "*")


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """(src_file, path, length) of every file whose path below ``root`` starts with ``prefix``; none is opened."""
    files = _found(spark, "binaryFile", _selected(root, prefix), "path string, length long")
    return files.select(_below(root, F.col("_metadata.file_path")).alias("src_file"), "path", "length")


def bucket_count(spark: SparkSession, folder: str, table: str = "play_log", bucket_bytes: int = 64 << 20) -> int:
    """How many buckets keep one bucket of a table built from this input within a task.

    Follows the size of the input's compressed files; tables that are joined in
    place need the same count.
    """
    total = list_files(spark, folder, f"{table}.parquet").agg(F.sum("length")).first()[0] or 0
    return total // bucket_bytes + 1


def scan_files(spark: SparkSession, root: str, prefix: str = "", paths: list[str] | None = None) -> DataFrame:
    """(src_file, body) of these files, each read whole; ``paths`` names them instead of a prefix.

    A final newline ends the text and is not part of it.
    """
    raw = _found(spark, "text", _selected(root, prefix) if paths is None else paths, "value string", wholetext="true")
    return raw.select(
        _below(root, F.col("_metadata.file_path")).alias("src_file"), F.regexp_replace("value", "\\n\\z", "").alias("body")
    )


def scan_lines(spark: SparkSession, root: str, prefix: str = "", paths: list[str] | None = None) -> DataFrame:
    """(src_file, line_no, line) of every line of these files, empty lines included.

    A large file is read in many tasks, one per block. Lines are stored as they are
    read; a line's number is its place in its block plus the lines of all blocks
    before it.
    """
    raw = _found(spark, "text", _selected(root, prefix) if paths is None else paths, "value string", lineSep="\n")
    lines = stored(
        raw.select(
            _below(root, F.col("_metadata.file_path")).alias("src_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"),
        ),
        "scanned-lines",
    )
    before = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("src_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_held"))
    starts = blocks.select("src_file", "_block", (F.coalesce(F.sum("_held").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(starts, ["src_file", "_block"]).select(
        "src_file", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), "line"
    )


@dataclass(frozen=True)
class FileInputs:
    """The raw inputs of a load, as files below ``root``.

    ``known_logs`` and ``known_songs`` (src_file) name files to leave out.
    """

    spark: SparkSession
    root: str
    logs: str = "log_data/"
    songs: str = "song_data/"
    json_paths: str = "log_jsonpaths.json"
    known_logs: DataFrame | None = None
    known_songs: DataFrame | None = None

    def _new(self, prefix: str, known: DataFrame | None) -> list[str] | None:
        """Where the files lie that are not known; None if that is the whole prefix.

        Folders without a known file are named as a whole, and only files beside known ones one by one.
        """
        if known is None or known.isEmpty():
            return None
        files = list_files(self.spark, self.root, prefix).join(known.select("src_file", F.lit(True).alias("_known")), "src_file", "left")
        files = files.select("path", F.coalesce("_known", F.lit(False)).alias("_known"), F.regexp_extract("path", "^(.*)/", 1).alias("_folder"))
        steps = F.split(_below(self.root, F.col("_folder")), "/")
        above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
        within = F.filter(above, lambda folder: F.startswith(F.concat(folder, F.lit("/")), F.lit(prefix)))
        folders = stored(files.groupBy("_folder").agg(F.bool_or("_known").alias("_known")).withColumn("_within", within), "folders")
        each = folders.select("_folder", "_known", F.posexplode("_within").alias("_depth", "_whole"))
        new = each.groupBy("_whole").agg(F.bool_or("_known").alias("_known")).where("not _known").join(each.drop("_known"), "_whole")
        top = new.groupBy("_folder").agg(F.min_by("_whole", "_depth").alias("_whole"))
        beside = files.where("not _known").join(top, "_folder", "left_anti")
        whole = [f"{self.root.rstrip('/')}/{r['_whole']}" for r in top.select("_whole").distinct().collect()]
        return whole + [r["path"] for r in beside.select("path").collect()]

    @cached_property
    def log_lines(self) -> DataFrame:
        return scan_lines(self.spark, self.root, self.logs, self._new(self.logs, self.known_logs))

    @cached_property
    def song_docs(self) -> DataFrame:
        return scan_files(self.spark, self.root, self.songs, self._new(self.songs, self.known_songs))

    @property
    def log_jsonpaths(self) -> DataFrame:
        """The key list of a file such as ``{"jsonpaths": ["$['artist']", "$['auth']"]}``."""
        paths = F.from_json("body", "jsonpaths array<string>")["jsonpaths"]
        return scan_files(self.spark, self.root, self.json_paths).select(F.posexplode(paths).alias("col_pos", "json_path"))
