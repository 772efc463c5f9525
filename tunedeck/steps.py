"""Single building blocks of the load, each run on its own over the whole input:
the play filter, renaming projection, derived start time, assignment casts,
not-null guards, the catalogue match, whole-row distinct, the key and time
expressions, keyed and sorted storage, and the join of the fact with the time
dimension.

They take (spark, folder of input tables) like ``tunedeck.jobs`` and exist so
that each block can be inspected, timed and tested in isolation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck import schemas
from tunedeck.functions import calendar
from tunedeck.operators import conform, star
from tunedeck.plans import pipeline
from tunedeck.plans.warehouse import Warehouse
from tunedeck.sources.files import bucket_count
from tunedeck.sources.inputs import Inputs

# The fact and the time dimension, both placed by the start time on which they join.
PLAYS_BY_TIME = replace(schemas.SONGPLAY, name="songplay_by_time", key="start_time", sort_by=("start_time",))
TIME_BY_TIME = replace(schemas.TIME, name="time_by_time", key="start_time")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return star.stage_parsed_events(Inputs(spark, folder).play_log)


def _songs(spark: SparkSession, folder: str) -> DataFrame:
    return star.stage_song_catalog(Inputs(spark, folder).song_catalog)


def _timed_plays(spark: SparkSession, folder: str) -> DataFrame:
    return star.plays(_events(spark, folder)).withColumn("start_time", calendar.epoch_ms_to_start_time("ts"))


def coerce_on_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines coerced to the staging types, with the reason a line is bad."""
    parsed = pipeline.parse_log_lines(Inputs(spark, folder))
    return parsed.withColumnRenamed("_reason", "reason")


def filter_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events whose page is exactly NextSong."""
    return star.plays(_events(spark, folder))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Plays projected to the user dimension's column names."""
    return conform.project_rename(
        star.plays(_events(spark, folder)),
        {"user_id": "userid", "first_name": "firstname", "last_name": "lastname", "gender": "gender", "level": "level"},
    )


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with the derived start time in front of all their columns."""
    p = star.plays(_events(spark, folder))
    return p.select(calendar.epoch_ms_to_start_time("ts").alias("start_time"), "*")


def assignment_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Staged songs cast into the song table's columns (year to smallint)."""
    return conform.assignment_cast(_songs(spark, folder), schemas.SONG)


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its required-column guards, as it is written."""
    fact = star.build_songplay(_events(spark, folder), _songs(spark, folder))
    return conform.conform(fact, schemas.SONGPLAY)


def match_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Plays left-joined to the catalogue on title, artist and whole length."""
    joined = star.match_catalogue(star.plays(_events(spark, folder)), _songs(spark, folder))
    return joined.select(
        "song", "artist", "length", F.col("_m_song_id").alias("song_id"), F.col("_m_artist_id").alias("artist_id")
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row distinct of the user attributes of plays (nulls compare equal)."""
    return star.user_rows(_events(spark, folder)).distinct()


def integer_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch milliseconds as whole seconds, rounded down."""
    return _events(spark, folder).select("ts", calendar.floor_seconds("ts").alias("seconds"))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch milliseconds as the zone-less start time."""
    return _events(spark, folder).select("ts", calendar.epoch_ms_to_start_time("ts").alias("start_time"))


def concat_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Session id and start time joined as text."""
    p = _timed_plays(spark, folder)
    return p.select(
        "sessionid", "start_time", F.concat(F.col("sessionid").cast("string"), F.col("start_time").cast("string")).alias("text")
    )


def md5_key(spark: SparkSession, folder: str) -> DataFrame:
    """The MD5 song-play key of each play."""
    p = _timed_plays(spark, folder)
    return p.select("sessionid", "start_time", calendar.songplay_key("sessionid", "start_time").alias("songplay_id"))


def _part(spark: SparkSession, folder: str, fn, name: str) -> DataFrame:
    p = _timed_plays(spark, folder)
    return p.select("start_time", fn(F.col("start_time")).cast("int").alias(name))


def extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of each play's start time."""
    return _part(spark, folder, calendar.hour_of, "hour")


def extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month of each play's start time."""
    return _part(spark, folder, calendar.day_of_month, "day")


def extract_week(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week of each play's start time."""
    return _part(spark, folder, calendar.iso_week, "week")


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month of each play's start time."""
    return _part(spark, folder, calendar.month_of, "month")


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of each play's start time."""
    return _part(spark, folder, calendar.year_of, "year")


def extract_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday (Sunday 0) of each play's start time."""
    return _part(spark, folder, calendar.weekday_from_sunday, "weekday")


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Events then songs, from the raw and the typed inputs; staging row counts."""
    wh = Warehouse.fresh(spark, "staging")
    wh.reset()
    pipeline.load_staging(wh, Inputs(spark, folder))
    return wh.row_counts([schemas.STG_EVENTS, schemas.STG_SONGS])


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a query result through a named column list in another order than the
    table's; the columns land by name, not by position. Returns the table."""
    wh = Warehouse.fresh(spark, "insert-select")
    wh.create_table(schemas.USERS)
    result = star.build_users(_events(spark, folder)).select("level", "gender", "last_name", "first_name", "user_id")
    wh.append(schemas.USERS, result)
    return wh.table(schemas.USERS)


def write_by_key(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """The fact stored bucketed by songplay_id and sorted by session and time; read back."""
    wh = Warehouse.fresh(spark, "by-key", buckets=buckets or bucket_count(spark, folder), clustered=True)
    wh.create_table(schemas.SONGPLAY)
    wh.append(schemas.SONGPLAY, star.build_songplay(_events(spark, folder), _songs(spark, folder)))
    return wh.table(schemas.SONGPLAY)


def write_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension stored range-partitioned and sorted by start_time; read back."""
    wh = Warehouse.fresh(spark, "sorted", clustered=True)
    wh.create_table(schemas.TIME)
    fact = star.build_songplay(_events(spark, folder), _songs(spark, folder))
    wh.append(schemas.TIME, star.build_time(fact))
    return wh.table(schemas.TIME)


def join_time(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Attach calendar columns to fact rows from the time dimension.

    The dimension is first cut to one row per start_time (its columns are a
    function of start_time), so the join never multiplies fact rows. Where both
    are stored by start_time, neither moves; Spark copies the dimension to every
    executor instead if it is small.
    """
    return fact.join(time_dim.dropDuplicates(["start_time"]), "start_time", "left")


def replicate_dimension(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Fact rows with calendar columns, from a fact and a time dimension stored side by side by start time."""
    wh = Warehouse.fresh(spark, "by-time", buckets=buckets or bucket_count(spark, folder), clustered=True)
    wh.append(PLAYS_BY_TIME, star.build_songplay(_events(spark, folder), _songs(spark, folder)))
    wh.append(TIME_BY_TIME, star.build_time(wh.table(PLAYS_BY_TIME)))
    return join_time(wh.table(PLAYS_BY_TIME), wh.table(TIME_BY_TIME))


def _catalog_counts(wh: Warehouse) -> DataFrame:
    """(table_name, n_rows) for every table the warehouse's catalog holds."""
    names = {t.name for t in wh.spark.catalog.listTables(wh.database)}
    specs = [s for s in schemas.ALL_TABLES + schemas.QUARANTINE_TABLES if s.name in names]
    return wh.row_counts(specs)


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven tables (again: creation is skipped for existing tables),
    load the typed inputs into staging, and report the catalog's tables."""
    wh = Warehouse.fresh(spark, "create")
    for spec in schemas.ALL_TABLES:
        wh.create_table(spec)
    pipeline.stage_typed_inputs(wh, Inputs(spark, folder))
    for spec in schemas.ALL_TABLES:
        wh.create_table(spec)
    return _catalog_counts(wh)


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star, drop the two staging tables with their rows, and report the
    catalog's remaining tables."""
    wh = Warehouse.fresh(spark, "drop")
    wh.reset()
    pipeline.run_elt(wh, Inputs(spark, folder), raw=False)
    wh.drop_table(schemas.STG_EVENTS)
    wh.drop_table(schemas.STG_SONGS)
    return _catalog_counts(wh)


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star, then drop and re-create all seven tables; every table is
    present and empty afterwards."""
    wh = Warehouse.fresh(spark, "reset")
    wh.reset()
    pipeline.run_elt(wh, Inputs(spark, folder), raw=False)
    wh.reset()
    return wh.row_counts()
