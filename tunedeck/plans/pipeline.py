"""The load pipeline: staging loads, the star population, the end-to-end run,
the repeatable refresh with restart, and the day-by-day incremental load.

Every step reads the warehouse tables written by the steps before it, so each
write cuts lineage: a lost executor recomputes at most the step it was running.

Two write disciplines are offered:

* ``run_elt`` appends everywhere and clears nothing, as a plain bulk load does, so
  a second run without a reset compounds;
* ``refresh`` resets the tables and writes each table once with an overwrite,
  recording every finished step in a journal table. A stopped refresh resumes
  with the same run id: finished steps are skipped and an interrupted step is
  written again from scratch, so no partial write survives and none applies twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunedeck import schemas
from tunedeck.operators import star
from tunedeck.plans.analytics import primary_key_audit
from tunedeck.plans.warehouse import Warehouse
from tunedeck.schemas import TableSpec
from tunedeck.session import ensure_checkpoint_dir, stored
from tunedeck.sources import json_load
from tunedeck.sources.files import FileInputs
from tunedeck.sources.inputs import Inputs, file_dates, split_by_file_date

PLAYS_PER_TASK = 250_000  # about 100 MB of song plays to sort
QUARANTINE_LINE_KEYS = ("src_file", "line_no")
QUARANTINE_FILE_KEYS = ("src_file",)

STEPS_TABLE = TableSpec(
    "load_steps", schemas._struct(("run_id", schemas.S), ("step", schemas.S), ("finished_at", schemas.S))
)
DAYS_TABLE = TableSpec(
    "loaded_days",
    schemas._struct(
        ("file_date", schemas.T.DateType()), ("events_loaded", schemas.L),
        ("fact_rows_added", schemas.L), ("user_rows_added", schemas.L),
    ),
)


# Staging loads ---------------------------------------------------------------------


def parse_log_lines(inputs: Inputs | FileInputs) -> DataFrame:
    paths = json_load.json_paths_in_order(inputs.log_jsonpaths)
    return json_load.parse_lines_by_paths(inputs.log_lines, schemas.STG_EVENTS, paths)


def parse_song_docs(inputs: Inputs | FileInputs) -> DataFrame:
    return json_load.parse_documents_by_name(inputs.song_docs, schemas.STG_SONGS)


@dataclass(frozen=True)
class ParsedRecords:
    """Parsed records of one raw input, stored, and how many of them are good and bad."""

    table: TableSpec
    rows: DataFrame
    good: int
    bad: int


def parsed_records(parsed: DataFrame, table: TableSpec) -> ParsedRecords:
    """Store parsed records, so that good and bad ones are written without parsing again; both are counted meanwhile."""
    seen, bad = Observation(), F.col("_reason").isNotNull()
    counted = parsed.observe(seen, F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"))
    rows = stored(counted, f"parsed-{table.name}")
    return ParsedRecords(table, rows, seen.get["good"], seen.get["bad"])


class RawRecords:
    """The raw log lines and catalogue files of some inputs, parsed when a load first needs them.

    Loads that share this object load the same records without parsing them again.
    """

    def __init__(self, inputs: Inputs | FileInputs):
        self.inputs = inputs

    @cached_property
    def lines(self) -> ParsedRecords:
        return parsed_records(parse_log_lines(self.inputs), schemas.STG_EVENTS)

    @cached_property
    def docs(self) -> ParsedRecords:
        return parsed_records(parse_song_docs(self.inputs), schemas.STG_SONGS)


def begin_load(wh: Warehouse, records: ParsedRecords) -> DataFrame:
    """The records to load; ``load_totals`` gets how many are good and bad."""
    totals = [(records.table.name, records.good, records.bad)]
    wh.append(schemas.LOAD_TOTALS, wh.spark.createDataFrame(totals, schemas.LOAD_TOTALS.schema))
    return records.rows


def load_event_staging(wh: Warehouse, inputs: Inputs | FileInputs) -> None:
    """Append good log lines to stg_events and bad ones to quarantine; ``load_totals`` gets the counts."""
    parsed = begin_load(wh, RawRecords(inputs).lines)
    wh.append(schemas.STG_EVENTS, json_load.good_rows(parsed, schemas.STG_EVENTS))
    wh.append(schemas.BAD_LOG_LINES, json_load.bad_rows(parsed, QUARANTINE_LINE_KEYS))


def load_song_staging(wh: Warehouse, inputs: Inputs | FileInputs) -> None:
    """Append the records of good catalogue files to stg_songs and bad files to quarantine; ``load_totals`` gets the counts."""
    parsed = begin_load(wh, RawRecords(inputs).docs)
    wh.append(schemas.STG_SONGS, json_load.good_rows(parsed, schemas.STG_SONGS))
    wh.append(schemas.BAD_SONG_FILES, json_load.bad_rows(parsed, QUARANTINE_FILE_KEYS))


def quarantine_counts(wh: Warehouse, inputs: Inputs) -> DataFrame:
    """Bad lines per log file and bad catalogue files, by reason: empty, not_json or bad_value."""
    reason = (
        F.when(F.col("reason") == "empty", "empty").when(F.startswith("reason", F.lit("bad value")), "bad_value").otherwise("not_json")
    )
    lines = wh.table(schemas.BAD_LOG_LINES).groupBy("src_file", reason.alias("reason"))
    lines = lines.agg(F.count("*").alias("bad"), F.min("line_no").alias("first_line_no"))
    totals = inputs.log_lines.groupBy("src_file").agg(F.count("*").alias("total"))
    files = wh.table(schemas.BAD_SONG_FILES).select("src_file", reason.alias("reason")).distinct()
    one = F.lit(1).cast("bigint")
    columns = ("table_name", "src_file", "reason", "bad", "first_line_no", "total")
    return (
        lines.join(totals, "src_file")
        .withColumn("table_name", F.lit("stg_events"))
        .select(*columns)
        .unionByName(
            files.select(
                F.lit("stg_songs").alias("table_name"), "src_file", "reason", one.alias("bad"),
                F.lit(None).cast("int").alias("first_line_no"), one.alias("total"),
            )
        )
    )


def stage_typed_inputs(wh: Warehouse, inputs: Inputs) -> None:
    """Append the already split log and the typed catalogue to staging."""
    wh.append(schemas.STG_EVENTS, star.stage_parsed_events(inputs.play_log))
    wh.append(schemas.STG_SONGS, star.stage_song_catalog(inputs.song_catalog))


def load_staging(
    wh: Warehouse, inputs: Inputs | FileInputs, raw: bool = True, typed: bool = True, records: RawRecords | None = None
) -> None:
    """Events, then songs, from the raw and/or the typed inputs.

    Each staging table gets one append holding both sources, and each raw input
    is parsed once for its good rows and its quarantine. ``records`` are the raw
    inputs' records where several loads share them.
    """
    records = records or RawRecords(inputs)
    parsed_lines = begin_load(wh, records.lines) if raw else None
    parsed_docs = begin_load(wh, records.docs) if raw else None
    events, songs = [], []
    if typed:
        events.append(star.stage_parsed_events(inputs.play_log))
        songs.append(star.stage_song_catalog(inputs.song_catalog))
    if raw:
        events.append(json_load.good_rows(parsed_lines, schemas.STG_EVENTS))
        songs.append(json_load.good_rows(parsed_docs, schemas.STG_SONGS))
    if events:
        wh.append(schemas.STG_EVENTS, _union(events))
    if raw:
        wh.append(schemas.BAD_LOG_LINES, json_load.bad_rows(parsed_lines, QUARANTINE_LINE_KEYS))
    if songs:
        wh.append(schemas.STG_SONGS, _union(songs))
    if raw:
        wh.append(schemas.BAD_SONG_FILES, json_load.bad_rows(parsed_docs, QUARANTINE_FILE_KEYS))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Star population -------------------------------------------------------------------


def populate_star(wh: Warehouse) -> None:
    """Append songplay, users, song, artist and time, in that order.

    Every build reads the staging tables as stored; time reads the songplay
    table as written. Plays without a session, time or user id, and catalogue
    records without a song or artist id, are missing from the table that requires
    the value only, and are set aside rather than failing the whole load.
    """
    ev = wh.table(schemas.STG_EVENTS)
    so = wh.table(schemas.STG_SONGS)
    wh.append(schemas.SONGPLAY, star.build_songplay(with_play_key(ev), so))
    wh.append(schemas.PLAYS_WITHOUT_KEY, plays_without_key(ev))
    wh.append(schemas.USERS, star.build_users(ev))
    wh.append(schemas.PLAYS_WITHOUT_USER, plays_without_user(ev))
    wh.append(schemas.SONG, star.build_song(with_id(so, "song_id")))
    wh.append(schemas.ARTIST, star.build_artist(with_id(so, "artist_id")))
    wh.append(schemas.SONGS_WITHOUT_ID, songs_without_id(so))
    wh.append(schemas.TIME, star.build_time(wh.table(schemas.SONGPLAY)))


def with_play_key(events: DataFrame) -> DataFrame:
    """Events with a session and a time, which make up a song play's key."""
    return events.where("sessionid is not null and ts is not null")


def plays_without_key(events: DataFrame) -> DataFrame:
    return star.plays(events).where("sessionid is null or ts is null")


def with_id(stg_songs: DataFrame, key: str) -> DataFrame:
    """Catalogue rows that carry the dimension's key; the rest are set aside."""
    return stg_songs.where(F.col(key).isNotNull())


def songs_without_id(stg_songs: DataFrame) -> DataFrame:
    """Catalogue records a raw file gave without a song or artist id."""
    return stg_songs.where(F.col("song_id").isNull() | F.col("artist_id").isNull())


def plays_without_user(ev: DataFrame) -> DataFrame:
    """Plays that carry no user id, as rows of the table that sets them aside."""
    return star.users_without_id(ev).select(
        F.col("sessionid").alias("session_id"), "ts", "level", "location", F.col("useragent").alias("user_agent")
    )


def populate_unique_star(wh: Warehouse) -> None:
    """Write the star with one row per declared key, then check keys and references.

    Fails if a key repeats or a play names a user, song or artist without a row.
    """
    ev, so = wh.table(schemas.STG_EVENTS), wh.table(schemas.STG_SONGS)
    parts = star.plays(ev).count() // PLAYS_PER_TASK + 1
    wh.overwrite(schemas.SONGPLAY, star.one_row_per_play(star.build_songplay(ev, so), parts))
    dimensions = {schemas.USERS: star.build_users(ev), schemas.SONG: star.build_song(so), schemas.ARTIST: star.build_artist(so)}
    for spec, rows in dimensions.items():
        wh.overwrite(spec, star.one_row_per_key(rows, spec.key))
    plays = wh.table(schemas.SONGPLAY)
    wh.overwrite(schemas.TIME, star.build_time(plays))
    repeated = primary_key_audit({s.name: (wh.table(s), s.key) for s in (schemas.SONGPLAY, *dimensions)})
    if not repeated.isEmpty():
        raise ValueError(f"repeated keys in {wh.database}: {repeated.take(5)}")
    for spec in dimensions:
        known = star.held_in_memory(wh.table(spec).select(spec.key))
        unknown = plays.where(F.col(spec.key).isNotNull()).join(known, spec.key, "left_anti")
        if not unknown.isEmpty():
            raise ValueError(f"plays in {wh.database} without a row in {spec.name}: {unknown.take(5)}")


def run_elt(
    wh: Warehouse, inputs: Inputs | FileInputs, raw: bool = True, typed: bool = True, records: RawRecords | None = None
) -> DataFrame:
    """Load staging, then populate the star; appends only. Returns row counts."""
    load_staging(wh, inputs, raw=raw, typed=typed, records=records)
    populate_star(wh)
    return wh.row_counts()


# Repeatable refresh with restart -----------------------------------------------------


class StopRequested(RuntimeError):
    """Raised to stop a refresh at a chosen step (used to exercise restarts)."""


@dataclass
class Refresh:
    """Reset, then load every table once, journaling each finished step.

    ``stop_before`` stops the run before a step starts; ``stop_during`` makes that
    step's write job fail part-way through, after some tasks have written.
    ``records`` are the raw inputs' records where several refreshes share them.
    """

    wh: Warehouse
    inputs: Inputs
    run_id: str = ""
    records: RawRecords | None = None

    def __post_init__(self):
        self.run_id = self.run_id or uuid.uuid4().hex
        self.records = self.records or RawRecords(self.inputs)

    def done_steps(self) -> set[str]:
        if not self.wh.exists(STEPS_TABLE):
            return set()
        rows = self.wh.table(STEPS_TABLE).where(F.col("run_id") == self.run_id).select("step").collect()
        return {r["step"] for r in rows}

    def _finish(self, step: str) -> None:
        row = [(self.run_id, step, dt.datetime.now(dt.timezone.utc).isoformat())]
        self.wh.append(STEPS_TABLE, self.wh.spark.createDataFrame(row, STEPS_TABLE.schema))

    def steps(self):
        inputs, wh, records = self.inputs, self.wh, self.records

        @cache
        def lines():
            return begin_load(wh, records.lines)

        @cache
        def docs():
            return begin_load(wh, records.docs)

        def staged_events():
            return star.stage_parsed_events(inputs.play_log).unionByName(json_load.good_rows(lines(), schemas.STG_EVENTS))

        def staged_songs():
            return star.stage_song_catalog(inputs.song_catalog).unionByName(json_load.good_rows(docs(), schemas.STG_SONGS))

        def ev():
            return wh.table(schemas.STG_EVENTS)

        def so():
            return wh.table(schemas.STG_SONGS)

        return [
            (schemas.STG_EVENTS, staged_events),
            (schemas.BAD_LOG_LINES, lambda: json_load.bad_rows(lines(), QUARANTINE_LINE_KEYS)),
            (schemas.STG_SONGS, staged_songs),
            (schemas.BAD_SONG_FILES, lambda: json_load.bad_rows(docs(), QUARANTINE_FILE_KEYS)),
            (schemas.SONGPLAY, lambda: star.build_songplay(with_play_key(ev()), so())),
            (schemas.PLAYS_WITHOUT_KEY, lambda: plays_without_key(ev())),
            (schemas.USERS, lambda: star.build_users(ev())),
            (schemas.PLAYS_WITHOUT_USER, lambda: plays_without_user(ev())),
            (schemas.SONG, lambda: star.build_song(with_id(so(), "song_id"))),
            (schemas.ARTIST, lambda: star.build_artist(with_id(so(), "artist_id"))),
            (schemas.SONGS_WITHOUT_ID, lambda: songs_without_id(so())),
            (schemas.TIME, lambda: star.build_time(wh.table(schemas.SONGPLAY))),
        ]

    def run(self, stop_before: str | None = None, stop_during: str | None = None) -> DataFrame:
        done = self.done_steps()
        if "reset" not in done:
            self.wh.reset(schemas.ALL_TABLES + schemas.QUARANTINE_TABLES)
            self._finish("reset")
        for spec, build in self.steps():
            if spec.name in done:
                continue
            if spec.name == stop_before:
                raise StopRequested(f"stopped before {spec.name}")
            df = build()
            if spec.name == stop_during:
                df = _fail_part_way(df, spec.name)
            self.wh.overwrite(spec, df)
            self._finish(spec.name)
        return self.wh.row_counts()


def _fail_part_way(df: DataFrame, step: str) -> DataFrame:
    """Make every task that writes ``df`` fail at its second row."""
    second = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 1
    first, *others = df.columns
    broken = F.when(second, F.raise_error(F.lit(f"stopped during {step}"))).otherwise(F.col(first))
    return df.select(broken.cast(df.schema[first].dataType).alias(first), *others)


# Incremental load by file date ---------------------------------------------------------


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> object:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


DAILY_EVENTS, DAILY_SONGPLAY, DAILY_USERS, DAILY_TIME = (
    spec.by_file_date() for spec in (schemas.STG_EVENTS, schemas.SONGPLAY, schemas.USERS, schemas.TIME)
)


@dataclass
class DailyLoad:
    """Load the split log by file date into a warehouse of its own.

    song and artist are built once from the whole catalogue. For each file date
    not yet in the ``loaded_days`` journal, its rows go to stg_events, its plays'
    fact rows to songplay, their calendar rows to time, and to users only the
    user combinations that no loaded date holds (compared with nulls equal).

    These four tables are stored by file date and a load replaces whole dates, so
    one that stopped anywhere can be run again. Several pending dates are loaded
    in one pass, which equals loading them one by one: each date's plays match
    the same catalogue, and a combination belongs to the first date that has it.
    """

    wh: Warehouse
    inputs: Inputs

    def prepare(self) -> None:
        wh = self.wh
        dimensions = (schemas.STG_SONGS, schemas.SONG, schemas.ARTIST)
        for spec in (*dimensions, DAILY_EVENTS, DAILY_SONGPLAY, DAILY_USERS, DAILY_TIME, DAYS_TABLE):
            wh.create_table(spec)
        if wh.table(schemas.ARTIST).isEmpty():  # the last of the three to be written
            wh.overwrite(schemas.STG_SONGS, star.stage_song_catalog(self.inputs.song_catalog))
            wh.overwrite(schemas.SONG, star.build_song(wh.table(schemas.STG_SONGS)))
            wh.overwrite(schemas.ARTIST, star.build_artist(wh.table(schemas.STG_SONGS)))

    def loaded_dates(self) -> list[dt.date]:
        return [r["file_date"] for r in self.wh.table(DAYS_TABLE).select("file_date").collect()]

    def load(self, log: DataFrame, dates: list[dt.date]) -> None:
        """Load file dates of ``log``, which has a column ``file_date``, and record them last."""
        wh, keep = self.wh, ("file_date",)
        loaded = self.loaded_dates()
        pending = sorted(set(dates) - set(loaded))
        if not pending:
            return

        def now(spec: TableSpec) -> DataFrame:
            return wh.table(spec).where(F.col("file_date").isin(pending))

        wh.overwrite(DAILY_EVENTS, star.stage_parsed_events(log.where(F.col("file_date").isin(pending)), keep=keep))
        wh.overwrite(DAILY_SONGPLAY, star.build_songplay(now(DAILY_EVENTS), wh.table(schemas.STG_SONGS), keep=keep))
        wh.overwrite(DAILY_TIME, star.build_time(now(DAILY_SONGPLAY), keep=keep))
        columns = schemas.USERS.columns
        seen = star.user_rows(now(DAILY_EVENTS), keep=keep).where("user_id is not null").groupBy(*columns).agg(F.min("file_date").alias("file_date"))
        known = wh.table(DAILY_USERS).where(F.col("file_date").isin(loaded))
        wh.overwrite(DAILY_USERS, seen.join(known, _null_safe_on(seen, known, columns), "left_anti").checkpoint())

        per_day = now(DAILY_EVENTS).groupBy("file_date").agg(F.count("*").alias("events_loaded"))
        for spec, name in ((DAILY_SONGPLAY, "fact_rows_added"), (DAILY_USERS, "user_rows_added")):
            per_day = per_day.join(now(spec).groupBy("file_date").agg(F.count("*").alias(name)), "file_date", "left")
        wh.append(DAYS_TABLE, per_day.na.fill(0))

    def run(self, batch_days: int = 14) -> DataFrame:
        """Load every file date in date order, ``batch_days`` dates per pass."""
        ensure_checkpoint_dir(self.wh.spark)
        self.prepare()
        log = split_by_file_date(self.inputs.play_log)
        dates = file_dates(log)
        for i in range(0, len(dates), batch_days):
            self.load(log, dates[i : i + batch_days])
        return self.wh.table(DAYS_TABLE)
