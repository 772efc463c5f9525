"""Sessions, sequences and co-occurrence over the activity log.

Per-user and per-session orderings use the chunked window operators in
``operators.sequence``, so neither the busiest account nor a shared logged-out
session is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunedeck.functions.calendar import event_date
from tunedeck.functions.text import has_user, user_number
from tunedeck.operators.sequence import HOUR_MS, hour_chunk, with_previous
from tunedeck.operators.star import held_in_memory, plays
from tunedeck.schemas import PLAY_LOG_COLUMNS
from tunedeck.session import stored

GAP_MS = 1_800_000


def _is_play():
    return F.col("page") == F.lit("NextSong")


def session_summary(play_log: DataFrame) -> DataFrame:
    is_play = _is_play()
    return (
        play_log.groupBy(F.col("sessionid").alias("session_id"))
        .agg(
            F.min(F.when(has_user("userid"), user_number("userid"))).alias("user_id"),
            F.min("ts").alias("first_ms"),
            F.max("ts").alias("last_ms"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(is_play, 1)).alias("plays"),
            F.countDistinct(F.when(is_play, F.col("artist")), F.col("song")).alias("distinct_songs"),
        )
        .select(
            "session_id",
            "user_id",
            "first_ms",
            "last_ms",
            ((F.col("last_ms") - F.col("first_ms")) / F.lit(1000.0)).alias("duration_s"),
            "events",
            "plays",
            "distinct_songs",
        )
    )


def gap_sessions(rows: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Per-user sessions split by gaps of more than ``gap_ms`` between rows.

    Input has ``user_id``, ``ts`` and a boolean ``_play``. One sorted pass per
    (user, hour) finds each row's previous row and marks session starts; rows are
    then folded into segments (user, hour, session start within the hour, or none
    when the hour continues an earlier session) on the same partitioning. A
    user's segments, at most one per session plus one per active hour, are
    stitched into sessions by carrying the last start forward, and sessions are
    numbered in time order. No step holds more than one hour of one user's rows.
    """
    prev = with_previous(rows, ["user_id"], ["ts"], ["ts"], keep_chunk=True)
    is_start = F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms)
    w = Window.partitionBy("user_id", "_chunk").orderBy("ts", F.desc("_start")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = prev.withColumn("_start", is_start).withColumn(
        "_seg", F.max(F.when(F.col("_start"), F.col("ts"))).over(w)
    )
    segments = marked.groupBy("user_id", "_chunk", "_seg").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        F.count(F.when(F.col("_play"), 1)).alias("_plays"),
    )
    ws = Window.partitionBy("user_id").orderBy("_chunk", F.col("_seg").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stitched = segments.withColumn("_session", F.last("_seg", ignorenulls=True).over(ws))
    sessions_ = stitched.groupBy("user_id", "_session").agg(
        F.min("_first").alias("start_ms"),
        F.max("_last").alias("end_ms"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_plays").cast("bigint").alias("plays"),
    )
    numbered = Window.partitionBy("user_id").orderBy("start_ms")
    return sessions_.select(
        "user_id",
        F.row_number().over(numbered).cast("int").alias("session_no"),
        "start_ms",
        "end_ms",
        "events",
        "plays",
    )


def sessionize_by_gap(play_log: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    rows = play_log.where(has_user("userid")).select(
        user_number("userid").alias("user_id"), "ts", _is_play().alias("_play")
    )
    return gap_sessions(rows, gap_ms)


def level_rows(play_log: DataFrame) -> DataFrame:
    """(user_id, ts, level) of every logged-in row with a level, any page."""
    return play_log.where(has_user("userid") & F.col("level").isNotNull()).select(
        user_number("userid").alias("user_id"), "ts", "level"
    )


def level_changes_from(rows: DataFrame) -> DataFrame:
    """Rows whose level differs from the user's previous row (ts, then 'free' < 'paid')."""
    prev = with_previous(rows, ["user_id"], ["ts", "level"], ["level"])
    return prev.where(
        F.col("prev_level").isNotNull() & (F.col("level") != F.col("prev_level"))
    ).select(
        "user_id",
        F.col("ts").alias("changed_ms"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def level_changes(play_log: DataFrame) -> DataFrame:
    return level_changes_from(level_rows(play_log))


def level_spells_from(rows: DataFrame) -> DataFrame:
    """Each user's spells of constant level as validity intervals.

    Spell starts are the user's first row and each level change; there are few
    per user, so ordering them per user is a small window.
    """
    first = rows.groupBy("user_id").agg(F.min(F.struct("ts", "level")).alias("_f")).select(
        "user_id", F.col("_f.level").alias("level"), F.col("_f.ts").alias("valid_from_ms")
    )
    changes = level_changes_from(rows).select(
        "user_id", F.col("to_level").alias("level"), F.col("changed_ms").alias("valid_from_ms")
    )
    starts = first.unionByName(changes)
    w = Window.partitionBy("user_id").orderBy("valid_from_ms", "level")
    nxt = F.lead("valid_from_ms").over(w)
    return starts.select(
        "user_id",
        "level",
        "valid_from_ms",
        nxt.alias("valid_to_ms"),
        nxt.isNull().alias("is_current"),
    )


def level_spells(play_log: DataFrame) -> DataFrame:
    return level_spells_from(level_rows(play_log))


def latest_user_rows(play_log: DataFrame) -> DataFrame:
    """Each user's latest attributes: greatest ts, ties to the greatest (level,
    first name, last name, gender) with nulls lowest."""
    rows = play_log.where(has_user("userid")).select(
        user_number("userid").alias("user_id"),
        F.struct(
            F.col("ts").alias("last_seen_ms"),
            "level",
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
        ).alias("_r"),
    )
    return latest_of(rows)


def latest_of(rows: DataFrame) -> DataFrame:
    """Reduce (user_id, _r) rows to the greatest _r per user (a mergeable max)."""
    best = rows.groupBy("user_id").agg(F.max("_r").alias("_r"))
    return best.select(
        "user_id", "_r.first_name", "_r.last_name", "_r.gender", "_r.level", "_r.last_seen_ms"
    )


def numbered_songs(song_plays: DataFrame) -> DataFrame:
    """(artist, song, song_no) of every song played; numbers ascend as artist and song do.

    A number stands for two long texts where many rows per song are shuffled.
    """
    songs = song_plays.select("artist", "song").distinct().orderBy("artist", "song")
    return stored(songs.withColumn("song_no", F.monotonically_increasing_id()), "numbered-songs")


def _distinct_song_plays(play_log: DataFrame) -> DataFrame:
    event_cols = [c for c in PLAY_LOG_COLUMNS if c != "src_file"]
    return (
        plays(play_log)
        .where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        .select(*event_cols)
        .distinct()
    )


def song_transitions(play_log: DataFrame) -> DataFrame:
    """Every (from, to) step between consecutive plays of a session (repeats once)."""
    p = _distinct_song_plays(play_log).select("sessionid", "ts", "iteminsession", "artist", "song")
    prev = with_previous(p, ["sessionid"], ["ts", "iteminsession"], ["artist", "song"])
    return prev.where(F.col("prev_artist").isNotNull()).select(
        F.col("prev_artist").alias("from_artist"),
        F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"),
        F.col("song").alias("to_song"),
    )


def numbered_transitions(play_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The steps of ``song_transitions`` as (src, dst) song numbers, and the songs they stand for."""
    p = _distinct_song_plays(play_log)
    songs = numbered_songs(plays(play_log).where("artist is not null and song is not null"))
    p = p.join(held_in_memory(songs), ["artist", "song"]).select("sessionid", "ts", "iteminsession", "song_no")
    prev = with_previous(stored(p, "numbered-plays"), ["sessionid"], ["ts", "iteminsession"], ["song_no"])
    return prev.where("prev_song_no is not null").select(F.col("prev_song_no").alias("src"), F.col("song_no").alias("dst")), songs


def next_song_transitions(play_log: DataFrame, min_count: int = 5) -> DataFrame:
    return (
        song_transitions(play_log)
        .groupBy("from_artist", "from_song", "to_artist", "to_song")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .where(F.col("transitions") >= min_count)
    )


def co_listened_song_pairs(play_log: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Unordered song pairs played in at least ``min_sessions`` common sessions.

    A song in fewer than ``min_sessions`` sessions cannot be in a qualifying pair,
    so such songs are removed before the session self-join (exact pruning). The
    self-join is an equi-join on the session; pair counts are combined map-side.
    Songs are numbers until the qualifying pairs are known, as every pair of every
    session may have to be shuffled.
    """
    p = plays(play_log).where(F.col("artist").isNotNull() & F.col("song").isNotNull()).select("sessionid", "artist", "song")
    songs = numbered_songs(p)
    heard = stored(p.join(held_in_memory(songs), ["artist", "song"]).select("sessionid", "song_no").distinct(), "heard-songs")
    support = heard.groupBy("song_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_sessions)
    frequent = heard.join(support, "song_no", "left_semi")
    a, b = (frequent.select("sessionid", F.col("song_no").alias(n)) for n in ("_a", "_b"))
    pairs = (
        a.join(b, "sessionid")
        .where("_a < _b")
        .groupBy("_a", "_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
    for side in ("a", "b"):
        names = songs.select(F.col("artist").alias(f"artist_{side}"), F.col("song").alias(f"song_{side}"), F.col("song_no").alias(f"_{side}"))
        pairs = pairs.join(held_in_memory(names), f"_{side}")
    return pairs.select("artist_a", "song_a", "artist_b", "song_b", "sessions")


def approx_session_length_quantiles(play_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of session duration from a mergeable quantile sketch.

    The sketch's rank error is 1/accuracy, well inside one percent.
    """
    ps = [0.5, 0.9, 0.99]
    q = session_summary(play_log).agg(
        F.percentile_approx("duration_s", ps, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("duration_s"))
    return q.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("duration_s").cast("double").alias("duration_s")
    )


def song_skip_rate(play_log: DataFrame) -> DataFrame:
    """Share of each song's plays cut short by the session's next play.

    The next play is the one with the least greater ts, so the steps are taken
    between the distinct play times of a session. Its last play is not judged.
    """
    p = plays(play_log).select(*[c for c in PLAY_LOG_COLUMNS if c != "src_file"]).distinct()
    times = plays(play_log).select("sessionid", "ts").distinct()
    steps = with_previous(times, ["sessionid"], ["ts"], ["ts"]).where("prev_ts is not null")
    nexts = steps.select("sessionid", F.col("prev_ts").alias("ts"), F.col("ts").alias("_next"))
    known = p.where("artist is not null and song is not null and length is not null")
    skipped = (F.col("_next") - F.col("ts")) / F.lit(1000.0) < F.col("length")
    return (
        known.join(nexts, ["sessionid", "ts"])
        .groupBy("artist", "song")
        .agg(F.count("*").alias("judged"), F.count(F.when(skipped, 1)).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )


def peak_concurrent_sessions(play_log: DataFrame) -> DataFrame:
    """Most sessions open at one millisecond of each day, and the earliest such millisecond.

    A session is cut at full hours. Within an hour the number of open sessions is
    a running sum over its distinct start and end times, so no task sorts more
    than one hour, however long the log is.
    """
    spans = play_log.groupBy("sessionid").agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    hours = F.sequence(hour_chunk("_from"), hour_chunk("_to"))
    cut = spans.where("_from is not null").select("_from", "_to", F.explode(hours).alias("_hour"))
    opens = F.struct(F.greatest("_from", F.col("_hour") * HOUR_MS).alias("ms"), F.lit(1).alias("change"))
    closes = F.struct((F.col("_to") + 1).alias("ms"), F.lit(-1).alias("change"))
    changes = (
        cut.select("_hour", F.inline(F.array(opens, closes)))
        .where(hour_chunk("ms") == F.col("_hour"))
        .groupBy("_hour", "ms")
        .agg(F.sum("change").alias("change"))
    )
    running = F.sum("change").over(Window.partitionBy("_hour").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0))
    peak = F.max(F.struct(F.col("_open"), (-F.col("ms")).alias("_earliest")))
    return (
        changes.withColumn("_open", running)
        .groupBy(event_date("ms").alias("day"))
        .agg(peak.alias("_peak"))
        .select("day", F.col("_peak._open").alias("peak_sessions"), (-F.col("_peak._earliest")).alias("peak_ms"))
    )
