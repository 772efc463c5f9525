"""Star-schema builds: staging conversions, the song-play fact and four dimensions.

Each build is a pure function from DataFrames to a DataFrame in its table's
schema. Keys are not made unique: a user seen at two levels, an artist with two
spellings and two plays in the same session and second all repeat their key, as
the declared-but-unenforced keys of the warehouse allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedeck import schemas
from tunedeck.functions.calendar import (
    day_of_month,
    epoch_ms_to_start_time,
    hour_of,
    iso_week,
    month_of,
    songplay_key,
    weekday_from_sunday,
    year_of,
)
from tunedeck.functions.text import user_number
from tunedeck.operators.conform import assignment_cast, truncate_to_whole


def stage_parsed_events(play_log: DataFrame, whole=schemas.WHOLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split log events to typed event staging rows (repeats kept, src_file dropped).

    ``keep`` names extra input columns to carry along after the staging columns.
    """
    typed = play_log.withColumn("length", truncate_to_whole(F.col("length"), whole)).withColumn(
        "userid", user_number("userid")
    )
    return assignment_cast(typed, schemas.STG_EVENTS, keep=keep)


def stage_song_catalog(song_catalog: DataFrame, whole=schemas.WHOLE) -> DataFrame:
    """Typed catalogue records to song staging rows, coordinates and duration truncated."""
    out = song_catalog
    for c in ("artist_latitude", "artist_longitude", "duration"):
        out = out.withColumn(c, truncate_to_whole(F.col(c), whole))
    return assignment_cast(out, schemas.STG_SONGS)


def plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong'; a null page is not a play."""
    return events.where(F.col("page") == F.lit(schemas.PLAY_PAGE))


def held_in_memory(rows: DataFrame) -> DataFrame:
    """These rows as the side of a join that is held in memory, so that the other is never sorted.

    Spark broadcasts them if it estimates them to be under its broadcast threshold;
    otherwise each task holds its partition of them.
    """
    threshold = rows.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return rows if size <= threshold else rows.hint("shuffle_hash")


def match_catalogue(play_rows: DataFrame, stg_songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left outer equi-join of plays to catalogue rows on title, artist and whole length.

    Unmatched plays stay with null catalogue columns, null keys never match, and a
    play with n matching catalogue rows gives n rows. The catalogue side is pruned
    to the join keys and the two ids; Spark broadcasts it when its size is under the
    broadcast threshold. Otherwise both sides are shuffled and only the catalogue is
    held in memory, so a task needs no more of it as the log grows (with adaptive
    skew splitting for the hot song). ``keep`` names extra catalogue columns to carry along.
    """
    cat = stg_songs.select(
        F.col("title").alias("_m_title"),
        F.col("artist_name").alias("_m_artist"),
        F.col("duration").alias("_m_duration"),
        F.col("song_id").alias("_m_song_id"),
        F.col("artist_id").alias("_m_artist_id"),
        *keep,
    )
    cond = (
        (F.col("song") == F.col("_m_title"))
        & (F.col("artist") == F.col("_m_artist"))
        & (F.col("length") == F.col("_m_duration"))
    )
    return play_rows.join(held_in_memory(cat), cond, "left")


def build_songplay(stg_events: DataFrame, stg_songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per play and catalogue match (or one with null ids if none).

    ``keep`` names extra columns of either side to carry along after the fact's columns.
    """
    ev = plays(stg_events).withColumn("start_time", epoch_ms_to_start_time("ts"))
    joined = match_catalogue(ev, stg_songs, tuple(c for c in keep if c in stg_songs.columns))
    return joined.select(
        songplay_key("sessionid", "start_time").alias("songplay_id"),
        F.col("userid").alias("user_id"),
        F.col("_m_song_id").alias("song_id"),
        F.col("_m_artist_id").alias("artist_id"),
        F.col("sessionid").alias("session_id"),
        F.col("start_time"),
        F.col("level"),
        F.col("location"),
        F.col("useragent").alias("user_agent"),
        *keep,
    )


def user_rows(stg_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """User attributes of every play, before de-duplication (plus ``keep`` columns)."""
    return plays(stg_events).select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        F.col("gender"),
        F.col("level"),
        *keep,
    )


def build_users(stg_events: DataFrame) -> DataFrame:
    """Distinct (user_id, names, gender, level) over plays that carry a user id."""
    return user_rows(stg_events).where(F.col("user_id").isNotNull()).distinct()


def users_without_id(stg_events: DataFrame) -> DataFrame:
    """Plays that the user dimension sets aside because they carry no user id."""
    return plays(stg_events).where(F.col("userid").isNull())


def build_song(stg_songs: DataFrame) -> DataFrame:
    """Distinct song records of the whole catalogue, played or not."""
    return assignment_cast(
        stg_songs.select("song_id", "title", "artist_id", "year", "duration").distinct(),
        schemas.SONG,
    )


def build_artist(stg_songs: DataFrame) -> DataFrame:
    """Distinct artist records; coordinates as whole-number text ('35', '-90')."""
    return stg_songs.select(
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("string").alias("latitude"),
        F.col("artist_longitude").cast("string").alias("longitude"),
    ).distinct()


def calendar_parts(start_time: str = "start_time") -> list:
    """The six calendar columns of the time dimension for a start-time column."""
    st = F.col(start_time)
    return [
        hour_of(st).cast("smallint").alias("hour"),
        day_of_month(st).cast("smallint").alias("day"),
        iso_week(st).cast("smallint").alias("week"),
        month_of(st).cast("string").alias("month"),
        year_of(st).cast("smallint").alias("year"),
        weekday_from_sunday(st).cast("string").alias("weekday"),
    ]


def build_time(songplay: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar parts for every fact row, with no de-duplication (plus ``keep`` columns)."""
    return songplay.select(F.col("start_time"), *calendar_parts("start_time"), *keep)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Cut a dimension to one row per key: the least row by its other columns, in
    stored order, nulls first. Non-null keys only.

    ``min(struct(...))`` is a partial/final hash aggregate, so a hot key is
    combined map-side and never gathered into one task.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_least"))
        .select(key, *[F.col(f"_least.{c}").alias(c) for c in others])
    )


def one_row_per_play(songplay: DataFrame, parts: int) -> DataFrame:
    """One fact row per songplay_id: the first by song, artist, user, level, location and agent, nulls last.

    Finding the least of rows with texts sorts them. They are dealt to ``parts`` tasks
    first, so that each sorts a share that does not grow with the log.
    """
    ranked = ("song_id", "artist_id", "user_id", "level", "location", "user_agent")
    order = [part for c in ranked for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = songplay.repartition(parts, "songplay_id").groupBy("songplay_id").agg(F.min(F.struct(*order, "session_id", "start_time")).alias("_first"))
    return first.select("songplay_id", "_first.*").select(*schemas.SONGPLAY.columns)
