"""Input tables as they arrive for loading, read from a folder of Parquet files.

Each input is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy: Catalyst prunes the columns a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunedeck.functions.calendar import date_in_path
from tunedeck.session import stored

INPUT_TABLES = ("play_log", "log_lines", "log_jsonpaths", "song_catalog", "song_docs")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def split_by_file_date(play_log: DataFrame) -> DataFrame:
    """The log with a last column ``file_date``, stored in a folder per date.

    A load that works date by date then reads each date's own files only. Long
    days are spread over several files.
    """
    dated = play_log.withColumn("file_date", date_in_path("src_file"))
    return stored(dated.repartitionByRange("file_date", "ts"), "log-by-date", "file_date")


def file_dates(log: DataFrame) -> list[dt.date]:
    """The file dates of a log split by them, in order: one per day of its span."""
    return [r["file_date"] for r in log.select("file_date").distinct().orderBy("file_date").collect()]


@dataclass
class Inputs:
    """The raw inputs of one load, as lazily read DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @property
    def play_log(self) -> DataFrame:
        return self.table("play_log")

    @property
    def song_catalog(self) -> DataFrame:
        return self.table("song_catalog")

    @property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @property
    def log_jsonpaths(self) -> DataFrame:
        return self.table("log_jsonpaths")

    @property
    def song_docs(self) -> DataFrame:
        return self.table("song_docs")


class InputsBeforeCatalogueFiles(Inputs):
    """The same inputs before any raw catalogue file has arrived."""

    @property
    def song_docs(self) -> DataFrame:
        return super().song_docs.limit(0)
