"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``play_log``, ``song_catalog``, ``log_lines``, ``song_docs``,
``log_jsonpaths`` as Parquet) and returns its result as a DataFrame.

Jobs that only read build a lazy plan; jobs that load the warehouse write their
tables into a fresh run folder under the cluster's work folder and return what
they read back.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck import schemas
from tunedeck.operators import star
from tunedeck.plans import (
    activity,
    analytics,
    catalogue,
    dimensions,
    graph,
    models,
    pipeline,
    sessions,
    sketches,
    upkeep,
)
from tunedeck.plans.versions import VersionedWarehouse
from tunedeck.plans.warehouse import Warehouse
from tunedeck.session import stored
from tunedeck.sources import json_load
from tunedeck.sources.files import bucket_count
from tunedeck.sources.inputs import Inputs, InputsBeforeCatalogueFiles


def _staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    src = Inputs(spark, folder)
    return star.stage_parsed_events(src.play_log), star.stage_song_catalog(src.song_catalog)


def _star(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """The seven tables: those of a stored warehouse, or built from the folder."""
    if warehouse:
        return {spec.name: warehouse.table(spec) for spec in schemas.ALL_TABLES}
    ev, so = _staged(spark, folder)
    fact = star.build_songplay(ev, so)
    return {
        "stg_events": ev,
        "stg_songs": so,
        "songplay": fact,
        "users": star.build_users(ev),
        "song": star.build_song(so),
        "artist": star.build_artist(so),
        "time": star.build_time(fact),
    }


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).play_log


def _appended(wh: Warehouse, spec: schemas.TableSpec, rows: DataFrame) -> DataFrame:
    """The table as stored once ``rows`` are added to it."""
    wh.append(spec, rows)
    return wh.table(spec)


# Staging and table builds -------------------------------------------------------


def stage_parsed_events(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append split log events to stg_events as typed rows (lengths truncated, user ids numeric)."""
    return _appended(warehouse or Warehouse.fresh(spark, "events"), schemas.STG_EVENTS, _staged(spark, folder)[0])


def stage_song_catalog(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append typed catalogue records to stg_songs (coordinates and durations truncated)."""
    return _appended(warehouse or Warehouse.fresh(spark, "songs"), schemas.STG_SONGS, _staged(spark, folder)[1])


def build_songplay(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append to the song-play fact: one row per play and catalogue match."""
    wh = warehouse or Warehouse.fresh(spark, "songplay")
    return _appended(wh, schemas.SONGPLAY, star.build_songplay(*_staged(spark, folder)))


def build_users(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append distinct user attributes seen on plays to users; plays without a user id go to plays_without_user."""
    wh, events = warehouse or Warehouse.fresh(spark, "users"), _staged(spark, folder)[0]
    wh.append(schemas.PLAYS_WITHOUT_USER, pipeline.plays_without_user(events))
    return _appended(wh, schemas.USERS, star.build_users(events))


def build_song(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append distinct song records of the whole catalogue to song."""
    return _appended(warehouse or Warehouse.fresh(spark, "song"), schemas.SONG, star.build_song(_staged(spark, folder)[1]))


def build_artist(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append distinct artist records to artist, coordinates as whole-number text."""
    wh = warehouse or Warehouse.fresh(spark, "artist")
    return _appended(wh, schemas.ARTIST, star.build_artist(_staged(spark, folder)[1]))


def build_time(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the calendar parts of every start time to time, read from the songplay table.

    A warehouse without plays gets them from the folder first.
    """
    wh = warehouse or Warehouse.fresh(spark, "time")
    if not wh.exists(schemas.SONGPLAY) or wh.table(schemas.SONGPLAY).isEmpty():
        build_songplay(spark, folder, wh)
    return _appended(wh, schemas.TIME, star.build_time(wh.table(schemas.SONGPLAY)))


# Questions over the star ---------------------------------------------------------


def most_played_song(spark: SparkSession, folder: str | None, k: int = 1, warehouse: Warehouse | None = None) -> DataFrame:
    """Top k songs by fact rows, with titles."""
    t = _star(spark, folder, warehouse)
    return analytics.most_played_song(t["songplay"], t["song"], k)


def most_popular_artist(spark: SparkSession, folder: str | None, k: int = 1, warehouse: Warehouse | None = None) -> DataFrame:
    """Top k artists by fact rows, with names."""
    t = _star(spark, folder, warehouse)
    return analytics.most_popular_artist(t["songplay"], t["artist"], k)


def most_active_users(spark: SparkSession, folder: str | None, k: int = 10, warehouse: Warehouse | None = None) -> DataFrame:
    """Top k users by fact rows, matched or not, with names."""
    t = _star(spark, folder, warehouse)
    return analytics.most_active_users(t["songplay"], t["users"], k)


def placement_key_report(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> DataFrame:
    """How evenly each column of the star would spread its table's rows over machines."""
    tables = _star(spark, folder, warehouse)
    if not warehouse:  # the plays are read several times, and matched with the catalogue once
        tables["songplay"] = stored(tables["songplay"], "songplay")
        tables["time"] = star.build_time(tables["songplay"])
    keys = {s.name: s.key for s in schemas.STAR_TABLES if s.key}
    return analytics.placement_key_report({s.name: tables[s.name] for s in schemas.STAR_TABLES}, keys)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with user, song, artist and calendar attributes."""
    return analytics.star_join(*_staged(spark, folder))


def primary_key_audit(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> DataFrame:
    """Declared keys that repeat in the fact and dimensions."""
    t = _star(spark, folder, warehouse)
    return analytics.primary_key_audit(
        {
            "songplay": (t["songplay"], "songplay_id"),
            "users": (t["users"], "user_id"),
            "song": (t["song"], "song_id"),
            "artist": (t["artist"], "artist_id"),
        }
    )


def table_row_counts(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts of the seven tables after one load of the typed inputs."""
    return analytics.table_row_counts(_star(spark, folder, warehouse))


def catalogue_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays matched, unmatched and multiply matched to the catalogue."""
    ev, so = _staged(spark, folder)
    return analytics.catalogue_match_report(ev, so)


def song_listeners(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> DataFrame:
    """Plays and distinct listeners of every matched song."""
    return analytics.song_listeners(_star(spark, folder, warehouse)["songplay"])


def plays_by_release_decade(spark: SparkSession, folder: str | None, warehouse: Warehouse | None = None) -> DataFrame:
    """Plays of catalogue songs by release decade."""
    t = _star(spark, folder, warehouse)
    return analytics.plays_by_release_decade(t["songplay"], t["song"])


def unmatched_songs_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Most played songs the catalogue does not match."""
    ev, so = _staged(spark, folder)
    return analytics.unmatched_songs_top(ev, so, k)


def catalogue_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the catalogue's known defects."""
    return catalogue.catalogue_quality_report(Inputs(spark, folder).song_catalog)


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Artist ids listed under more than one name."""
    return catalogue.artist_name_variants(Inputs(spark, folder).song_catalog)


# Activity-log reports ----------------------------------------------------------


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and songs per reported artist."""
    return activity.artist_reach(_log(spark, folder))


def pseudonymised_plays(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The play history without anything that names a person, written as files of its own and read back.

    Without a secret a random one is used, so that no other export has the same keys.
    """
    return stored(activity.pseudonymised_plays(_log(spark, folder), secret or token_hex(32)), "plays-export")


def top_songs_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most played songs of each day."""
    return activity.top_songs_per_day(_log(spark, folder), k)


def top_songs_by_location(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most played songs of each listener location."""
    return activity.top_songs_by_location(_log(spark, folder), k)


def trending_songs_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Songs whose plays grew most from one ISO week to the next."""
    return activity.trending_songs_week_over_week(_log(spark, folder))


def plays_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per state code of listener locations."""
    return activity.plays_by_state(_log(spark, folder))


def user_agent_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and users per device platform."""
    return activity.user_agent_platforms(_log(spark, folder))


def plays_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by hour of day."""
    return activity.plays_by_hour_of_day(_log(spark, folder))


def plays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by weekday (Sunday first) with their share."""
    return activity.plays_by_weekday(_log(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active and paying users and plays per day."""
    return activity.daily_active_users(_log(spark, folder))


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active users and plays per ISO week."""
    return activity.weekly_active_users(_log(spark, folder))


def monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active and paying users and plays per month."""
    return activity.monthly_active_users(_log(spark, folder))


def paid_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's plays at the paid level."""
    return activity.paid_share_by_day(_log(spark, folder))


def error_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's requests that returned 404."""
    return activity.error_rate_by_day(_log(spark, folder))


def page_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and users by page and authentication state."""
    return activity.page_view_counts(_log(spark, folder))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeat lines per log file."""
    return activity.duplicate_event_report(_log(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per log file that landed after their own day."""
    return activity.late_event_report(_log(spark, folder))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged event once, with the file it first landed in."""
    return activity.dedupe_events(_log(spark, folder))


def user_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first and last activity, days, sessions and plays."""
    return activity.user_lifetime(_log(spark, folder))


def listening_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average reported listening time per user."""
    return activity.listening_time_per_user(_log(spark, folder))


def plays_rollup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by day with month, year and grand totals (ROLLUP)."""
    return activity.plays_rollup_calendar(_log(spark, folder))


def plays_cube_level_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners for all level/gender groupings (CUBE)."""
    return activity.plays_cube_level_gender(_log(spark, folder))


def repeat_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most repeated song and its share of their plays."""
    return activity.repeat_listens(_log(spark, folder))


def new_vs_returning_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO week, first-time and returning users."""
    return activity.new_vs_returning_weekly(_log(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of registration-month cohorts."""
    return activity.retention_cohorts(_log(spark, folder))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who cancelled, with their level and activity before it."""
    return activity.churned_users(_log(spark, folder))


def page_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users reaching visit, play, upgrade page and submitted upgrade."""
    return activity.page_funnel(_log(spark, folder))


def sample_plays_by_level(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of plays at the same rate in every level."""
    return activity.sample_plays_by_level(_log(spark, folder), fraction, seed)


# Sessions, sequences and graphs ------------------------------------------------


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per app session."""
    return sessions.session_summary(_log(spark, folder))


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions split by gaps of more than thirty minutes."""
    return sessions.sessionize_by_gap(_log(spark, folder))


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each upgrade or downgrade of a user's level."""
    return sessions.level_changes(_log(spark, folder))


def next_song_transitions(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """How often one song directly follows another within a session."""
    return sessions.next_song_transitions(_log(spark, folder), min_count)


def co_listened_song_pairs(spark: SparkSession, folder: str, min_sessions: int = 5) -> DataFrame:
    """Song pairs played in many common sessions."""
    return sessions.co_listened_song_pairs(_log(spark, folder), min_sessions)


def song_graph_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of songs in the next-song transition graph."""
    return graph.song_graph_rank(_log(spark, folder))


def artist_listener_components(spark: SparkSession, folder: str, min_shared: int = 3) -> DataFrame:
    """Communities of artists connected by shared listeners."""
    return graph.artist_listener_components(_log(spark, folder), min_shared)


def song_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often listeners cut each song short by starting another."""
    return sessions.song_skip_rate(_log(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Most sessions open at the same moment of each day, and when."""
    return sessions.peak_concurrent_sessions(_log(spark, folder))


def recover_missed_matches(spark: SparkSession, folder: str, max_gap: float = 2.0) -> DataFrame:
    """Catalogue songs of plays that miss an exact match by spelling or length only."""
    inputs = Inputs(spark, folder)
    return catalogue.recover_missed_matches(inputs.play_log, inputs.song_catalog, max_gap)


def raw_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON keys and value types that the raw log lines and catalogue files carry."""
    inputs = Inputs(spark, folder)
    log_keys = [json_load.path_to_key(p) for p in json_load.json_paths_in_order(inputs.log_jsonpaths)]
    lines = inputs.log_lines.select(F.array("line").alias("objects"))
    bodies = inputs.song_docs.dropDuplicates(["src_file"]).select(json_load.object_texts(F.col("body")).alias("objects"))
    return json_load.key_profile(lines, "log_lines", [k for k in log_keys if k]).unionByName(
        json_load.key_profile(bodies, "song_docs", schemas.STG_SONGS.columns)
    )


# Sketches -----------------------------------------------------------------------


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listeners per artist (HyperLogLog++)."""
    return sketches.approx_artist_listeners(_log(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of session duration."""
    return sessions.approx_session_length_quantiles(_log(spark, folder))


def approx_heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs with at least one percent of all plays."""
    return sketches.approx_heavy_hitter_songs(_log(spark, folder))


# Warehouse loads ----------------------------------------------------------------


def load_event_staging(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw log lines to stg_events by the positional key list; bad lines quarantined."""
    wh = warehouse or Warehouse.fresh(spark, "event-staging")
    wh.create_table(schemas.STG_EVENTS)
    pipeline.load_event_staging(wh, Inputs(spark, folder))
    return wh.table(schemas.STG_EVENTS)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines and catalogue files that a raw load sets aside, per source file and reason."""
    wh, inputs = Warehouse.fresh(spark, "quarantine"), Inputs(spark, folder)
    for spec in (schemas.STG_EVENTS, schemas.STG_SONGS, *schemas.QUARANTINE_TABLES):
        wh.create_table(spec)
    pipeline.load_event_staging(wh, inputs)
    pipeline.load_song_staging(wh, inputs)
    return pipeline.quarantine_counts(wh, inputs)


def load_song_staging(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw catalogue files to stg_songs by key name; bad files quarantined."""
    wh = warehouse or Warehouse.fresh(spark, "song-staging")
    wh.create_table(schemas.STG_SONGS)
    pipeline.load_song_staging(wh, Inputs(spark, folder))
    return wh.table(schemas.STG_SONGS)


def populate_star(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Typed inputs to staging, then the five star tables; counts of the five."""
    wh = warehouse or Warehouse.fresh(spark, "populate-star")
    pipeline.stage_typed_inputs(wh, Inputs(spark, folder))
    pipeline.populate_star(wh)
    return wh.row_counts(schemas.STAR_TABLES)


def run_elt(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw and typed inputs through staging into the star; counts of all seven tables."""
    wh = warehouse or Warehouse.fresh(spark, "run-elt")
    return pipeline.run_elt(wh, Inputs(spark, folder))


def rerun_without_reset(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end load run twice with no reset: every write appends."""
    wh = Warehouse.fresh(spark, "rerun")
    wh.reset()
    inputs = Inputs(spark, folder)
    records = pipeline.RawRecords(inputs)
    pipeline.run_elt(wh, inputs, records=records)
    return pipeline.run_elt(wh, inputs, records=records)


def refresh_star(spark: SparkSession, folder: str, runs: int = 2, warehouse: Warehouse | None = None) -> DataFrame:
    """Reset and reload, ``runs`` times in a row; the tables equal one run's."""
    wh = warehouse or Warehouse.fresh(spark, "refresh")
    inputs = Inputs(spark, folder)
    records = pipeline.RawRecords(inputs)
    out = None
    for _ in range(runs):
        out = pipeline.Refresh(wh, inputs, records=records).run()
    return out


def restart_after_stop(spark: SparkSession, folder: str, stop_during: str = "songplay") -> DataFrame:
    """A refresh that fails part-way through a write, then resumes with the same run id."""
    wh = Warehouse.fresh(spark, "restart")
    inputs = Inputs(spark, folder)
    first = pipeline.Refresh(wh, inputs)
    try:
        first.run(stop_during=stop_during)
    except Exception as stopped:  # the injected failure surfaces as a Spark job error
        if f"stopped during {stop_during}" not in str(stopped):
            raise
    else:
        raise RuntimeError(f"the refresh was not stopped during {stop_during}")
    return pipeline.Refresh(wh, inputs, run_id=first.run_id).run()


def write_clustered_star(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """The star in the clustered layout, read back: counts of the five tables."""
    wh = Warehouse.fresh(spark, "clustered", buckets=buckets or bucket_count(spark, folder), clustered=True)
    wh.reset()
    pipeline.stage_typed_inputs(wh, Inputs(spark, folder))
    pipeline.populate_star(wh)
    return wh.row_counts(schemas.STAR_TABLES)


def unique_key_star(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The star with unique keys, so that repeated lines and listings count once; its song plays."""
    wh = warehouse or Warehouse.fresh(spark, "unique-star")
    wh.reset()
    pipeline.stage_typed_inputs(wh, Inputs(spark, folder))
    pipeline.populate_unique_star(wh)
    return wh.table(schemas.SONGPLAY)


def load_warehouse_from_files(
    spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None, logs: str = "log_data/", songs: str = "song_data/"
) -> DataFrame:
    """Raw log and catalogue files below a folder, found by path prefix, into all seven tables; the song plays."""
    wh = warehouse or VersionedWarehouse.fresh(spark, "from-files")
    with wh.change() as change:
        change.reset(upkeep.TABLES)
        upkeep.add_new_files(change, folder, logs, songs)
    return wh.table(schemas.SONGPLAY)


def add_new_files(
    spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None, logs: str = "log_data/", songs: str = "song_data/"
) -> DataFrame:
    """Add the raw files that a warehouse loaded from files does not hold yet; rows per table."""
    wh = warehouse or VersionedWarehouse.fresh(spark, "new-files")
    with wh.change() as change:
        upkeep.add_new_files(change, folder, logs, songs)
    return wh.row_counts()


def erase_cancelled_users(spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None) -> DataFrame:
    """Erase users who cancelled from a warehouse, which is loaded first if empty; rows per table before and after."""
    wh = warehouse or VersionedWarehouse.fresh(spark, "erasure")
    if not wh.exists(schemas.STG_EVENTS) or wh.table(schemas.STG_EVENTS).isEmpty():
        with wh.change() as first:
            pipeline.run_elt(first, Inputs(spark, folder), raw=False)
    before = stored(wh.row_counts().withColumnRenamed("n_rows", "rows_before"), "row-counts")
    upkeep.erase_cancelled_users(wh)
    return before.join(wh.row_counts().withColumnRenamed("n_rows", "rows_after"), "table_name")


def ask_stored_warehouse(spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None) -> DataFrame:
    """The top song, the top artist and the ten most active users, from the tables of a warehouse alone.

    Without a warehouse, one is stored first, without the users who cancelled.
    """
    if warehouse is None:
        warehouse = VersionedWarehouse.fresh(spark, "stored")
        erase_cancelled_users(spark, folder, warehouse)
    later = VersionedWarehouse(spark.newSession(), database=warehouse.database)
    return analytics.closing_questions(*[later.table(s) for s in (schemas.SONGPLAY, schemas.SONG, schemas.ARTIST, schemas.USERS)])


def publish_new_version(spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None) -> DataFrame:
    """Rebuild a warehouse while others read it, then restore it: rows per table that a reader counts at each moment."""
    wh, inputs = warehouse or VersionedWarehouse.fresh(spark, "versions"), Inputs(spark, folder)
    reader = VersionedWarehouse(spark.newSession(), database=wh.database)

    def seen(moment: str) -> DataFrame:
        return stored(reader.row_counts().select(F.lit(moment).alias("moment"), "table_name", "n_rows"), f"seen-{moment}")

    with wh.change() as first:
        first.reset()
        pipeline.run_elt(first, inputs, raw=False)
    moments = [seen("before")]
    with wh.change() as rebuilt:
        rebuilt.reset()
        pipeline.run_elt(rebuilt, inputs)
        moments.append(seen("during"))
    moments.append(seen("after"))
    wh.restore()
    moments.append(seen("rolled_back"))
    return reduce(DataFrame.unionByName, moments)


def late_catalogue_update(spark: SparkSession, folder: str, warehouse: VersionedWarehouse | None = None) -> DataFrame:
    """Catalogue files that arrive after the load: song plays per song before and after."""
    wh = warehouse or VersionedWarehouse.fresh(spark, "late-catalogue")
    with wh.change() as first:
        pipeline.run_elt(first, InputsBeforeCatalogueFiles(spark, folder))

    def plays(name: str) -> DataFrame:
        return wh.table(schemas.SONGPLAY).groupBy("song_id").agg(F.count("*").alias(name))

    before = stored(plays("rows_before"), "plays-per-song")
    with wh.change() as change:
        upkeep.add_catalogue_files(change, Inputs(spark, folder).song_docs)
    both = before.unionByName(plays("rows_after"), allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after")]
    return both.groupBy("song_id").agg(*counts)


def incremental_load_by_day(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The split log loaded file date by file date; per-date counts of what each added."""
    wh = warehouse or Warehouse.fresh(spark, "daily")
    return pipeline.DailyLoad(wh, Inputs(spark, folder)).run()


# Slowly changing user dimensions ----------------------------------------------------


def users_current_level(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row-per-user current table, upserted file date by file date."""
    return dimensions.users_current_level(Warehouse.fresh(spark, "users-current"), _log(spark, folder))


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Level validity intervals, merged file date by file date, then the whole log again."""
    return dimensions.users_level_history(Warehouse.fresh(spark, "level-history"), _log(spark, folder))


# Models ---------------------------------------------------------------------------


def user_listening_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Users clustered into eight listening segments (k-means)."""
    return models.user_listening_segments(_log(spark, folder))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user churn risk from a logistic regression."""
    return models.churn_prediction(_log(spark, folder))


def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Free users' likelihood of submitting an upgrade."""
    return models.upgrade_propensity(_log(spark, folder))


def song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unplayed catalogue songs per user (implicit ALS)."""
    return models.song_recommendations(_star(spark, folder)["songplay"])


def daily_plays_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays forecast for the fourteen days after the log."""
    return models.daily_plays_forecast(_log(spark, folder))
