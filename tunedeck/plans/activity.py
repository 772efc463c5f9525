"""Reports over the split activity log (``play_log``): plays, listeners, pages,
calendar roll-ups, file delivery quality, user lifetimes and funnels.

Conventions shared by every report:

* a *play* is a row whose page is exactly 'NextSong' (repeats count);
* a *listener* or *active user* is a distinct non-empty ``userid``;
* a *song* is the exact (artist, song) text pair, both non-null;
* calendar parts come from start_time, floor(ts/1000) s after the epoch, no zone.

All are grouped aggregates with partial (map-side) combining, so a hot song,
user or day is pre-reduced on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunedeck.functions.calendar import (
    date_in_path,
    epoch_ms_to_start_time,
    event_date,
    iso_week,
    iso_week_year,
    weekday_from_sunday,
)
from tunedeck.functions.text import has_user, platform_of, state_codes, user_number
from tunedeck.operators.star import plays
from tunedeck.operators.topk import top_k_per_group
from tunedeck.schemas import PLAY_LOG_COLUMNS

EVENT_COLUMNS = [c for c in PLAY_LOG_COLUMNS if c != "src_file"]


def _is_play():
    return F.col("page") == F.lit("NextSong")


def _listener():
    """The userid when it names a user, else null (for distinct counts)."""
    return F.when(has_user("userid"), F.col("userid"))


def _song_plays(play_log: DataFrame) -> DataFrame:
    return plays(play_log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())


def _song_order():
    return [F.desc("plays"), F.asc("artist"), F.asc("song")]


def artist_reach(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct(_listener()).alias("listeners"),
            F.countDistinct("song").alias("songs"),
        )
    )


def top_songs_per_day(play_log: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        _song_plays(play_log)
        .groupBy(event_date("ts").alias("day"), "artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_k_per_group(counts, ["day"], _song_order(), k).select(
        "day", "rank", "artist", "song", "plays"
    )


def top_songs_by_location(play_log: DataFrame, k: int = 3) -> DataFrame:
    counts = (
        _song_plays(play_log)
        .where(F.col("location").isNotNull())
        .groupBy("location", "artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_k_per_group(counts, ["location"], _song_order(), k).select(
        "location", "rank", "artist", "song", "plays"
    )


def trending_songs_week_over_week(play_log: DataFrame, k: int = 10, min_plays: int = 20) -> DataFrame:
    """Songs with the highest growth from the previous ISO week.

    Weeks are keyed by their Monday, so the week before is seven days earlier
    even across a year boundary; the previous week's counts join on (song, Monday).
    """
    weekly = (
        _song_plays(play_log)
        .withColumn("week_start", F.to_date(F.date_trunc("week", epoch_ms_to_start_time("ts"))))
        .groupBy("week_start", "artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"),
        "artist",
        "song",
        F.col("plays").alias("prev_plays"),
    )
    grown = (
        weekly.where(F.col("plays") >= min_plays)
        .join(prev, ["week_start", "artist", "song"], "inner")
        .withColumn("growth", F.col("plays") / F.col("prev_plays"))
    )
    ranked = top_k_per_group(
        grown,
        ["week_start"],
        [F.desc("growth"), F.desc("plays"), F.asc("artist"), F.asc("song")],
        k,
    )
    return ranked.select(
        iso_week_year("week_start").cast("int").alias("iso_year"),
        iso_week("week_start").cast("int").alias("iso_week"),
        F.col("rank").cast("int").alias("rank"),
        "artist",
        "song",
        "plays",
        "prev_plays",
        "growth",
    )


def plays_by_state(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .select(F.explode(state_codes("location")).alias("state"), "userid")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(_listener()).alias("listeners"))
    )


def user_agent_platforms(play_log: DataFrame) -> DataFrame:
    return (
        play_log.groupBy(platform_of("useragent").alias("platform"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(_listener()).alias("users"))
    )


def plays_by_hour_of_day(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .groupBy(F.hour(epoch_ms_to_start_time("ts")).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(_listener()).alias("listeners"))
    )


def plays_by_weekday(play_log: DataFrame) -> DataFrame:
    per_day = (
        plays(play_log)
        .groupBy(weekday_from_sunday(epoch_ms_to_start_time("ts")).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    # At most seven aggregated rows reach this window.
    total = F.sum("plays").over(Window.partitionBy(F.lit(1)))
    return per_day.select("weekday", "plays", (F.col("plays") / total).alias("share"))


def _active_by(play_log: DataFrame, *keys) -> DataFrame:
    return (
        play_log.groupBy(*keys)
        .agg(
            F.countDistinct(_listener()).alias("active_users"),
            F.countDistinct(F.when(F.col("level") == F.lit("paid"), _listener())).alias("paying_users"),
            F.count(F.when(_is_play(), 1)).alias("plays"),
        )
        .where(F.col("active_users") > 0)
    )


def daily_active_users(play_log: DataFrame) -> DataFrame:
    return _active_by(play_log, event_date("ts").alias("day")).select(
        "day", "active_users", "paying_users", "plays"
    )


def monthly_active_users(play_log: DataFrame) -> DataFrame:
    st = epoch_ms_to_start_time("ts")
    return _active_by(
        play_log, F.year(st).cast("int").alias("year"), F.month(st).cast("int").alias("month")
    ).select("year", "month", "active_users", "paying_users", "plays")


def weekly_active_users(play_log: DataFrame) -> DataFrame:
    st = epoch_ms_to_start_time("ts")
    return (
        play_log.groupBy(
            iso_week_year(st).cast("int").alias("iso_year"), iso_week(st).cast("int").alias("iso_week")
        )
        .agg(
            F.countDistinct(_listener()).alias("active_users"),
            F.count(F.when(_is_play(), 1)).alias("plays"),
        )
        .where(F.col("active_users") > 0)
    )


def paid_share_by_day(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .groupBy(event_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("level") == F.lit("paid"), 1)).alias("paid_plays"),
        )
        .withColumn("paid_share", F.col("paid_plays") / F.col("plays"))
    )


def error_rate_by_day(play_log: DataFrame) -> DataFrame:
    return (
        play_log.groupBy(event_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


def page_view_counts(play_log: DataFrame) -> DataFrame:
    return play_log.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(_listener()).alias("users")
    )


def duplicate_event_report(play_log: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all columns, and extra copies."""
    per_row = play_log.groupBy(*PLAY_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("src_file")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
    )


def late_event_report(play_log: DataFrame) -> DataFrame:
    fd = date_in_path("src_file")
    ed = event_date("ts")
    lag_days = F.datediff(fd, ed)
    return play_log.groupBy("src_file").agg(
        F.first(fd).alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ed < fd, 1)).alias("late_rows"),
        F.count(F.when(ed > fd, 1)).alias("early_rows"),
        F.coalesce(F.max(F.when(ed < fd, lag_days)), F.lit(0)).cast("int").alias("max_late_days"),
    )


def dedupe_events(play_log: DataFrame) -> DataFrame:
    """Each event once (all columns but src_file equal, nulls equal), with the least file."""
    return (
        play_log.groupBy(*EVENT_COLUMNS)
        .agg(F.min("src_file").alias("src_file"))
        .select(*PLAY_LOG_COLUMNS)
    )


def user_lifetime(play_log: DataFrame) -> DataFrame:
    return (
        play_log.where(has_user("userid"))
        .groupBy(user_number("userid").alias("user_id"))
        .agg(
            F.min("ts").alias("first_ms"),
            F.max("ts").alias("last_ms"),
            F.countDistinct(event_date("ts")).alias("active_days"),
            F.countDistinct("sessionid").alias("sessions"),
            F.count(F.when(_is_play(), 1)).alias("plays"),
            F.min("registration").alias("registration"),
        )
    )


def listening_time_per_user(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .where(has_user("userid"))
        .groupBy(user_number("userid").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count("length").alias("timed_plays"),
            F.sum("length").alias("listening_s"),
        )
        .withColumn(
            "avg_length_s",
            F.when(F.col("timed_plays") > 0, F.col("listening_s") / F.col("timed_plays")),
        )
    )


def plays_rollup_calendar(play_log: DataFrame) -> DataFrame:
    st = epoch_ms_to_start_time("ts")
    return (
        plays(play_log)
        .select(
            F.year(st).cast("int").alias("year"),
            F.month(st).cast("int").alias("month"),
            F.dayofmonth(st).cast("int").alias("day"),
        )
        .rollup("year", "month", "day")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def plays_cube_level_gender(play_log: DataFrame) -> DataFrame:
    return (
        plays(play_log)
        .cube("level", "gender")
        .agg(
            (F.grouping("level") == 1).alias("level_all"),
            (F.grouping("gender") == 1).alias("gender_all"),
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct(_listener()).alias("listeners"),
        )
        .select("level", "gender", "level_all", "gender_all", "plays", "listeners")
    )


def repeat_listens(play_log: DataFrame) -> DataFrame:
    """Each user's most played song and its share of the user's song plays.

    Counts per (user, song) are reduced per user with ``min(struct(-plays, artist,
    song))``, an aggregate that combines map-side, so the busiest account never
    needs a sorted window of its own.
    """
    per_song = (
        _song_plays(play_log)
        .where(has_user("userid"))
        .groupBy(user_number("userid").alias("user_id"), "artist", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    best = per_song.groupBy("user_id").agg(
        F.min(F.struct((-F.col("plays")).alias("neg"), "artist", "song")).alias("_best"),
        F.sum("plays").alias("_all"),
    )
    return best.select(
        "user_id",
        F.col("_best.artist").alias("artist"),
        F.col("_best.song").alias("song"),
        (-F.col("_best.neg")).alias("plays"),
        (-F.col("_best.neg") / F.col("_all")).alias("share"),
    )


def new_vs_returning_weekly(play_log: DataFrame) -> DataFrame:
    active = play_log.where(has_user("userid")).select("userid", "ts")
    first = active.groupBy("userid").agg(F.min("ts").alias("first_ts")).select(
        "userid",
        iso_week_year(epoch_ms_to_start_time("first_ts")).alias("fy"),
        iso_week(epoch_ms_to_start_time("first_ts")).alias("fw"),
    )
    st = epoch_ms_to_start_time("ts")
    weeks = active.select(
        "userid", iso_week_year(st).alias("iso_year"), iso_week(st).alias("iso_week")
    ).distinct()
    flagged = weeks.join(first, "userid").withColumn(
        "is_new", (F.col("iso_year") == F.col("fy")) & (F.col("iso_week") == F.col("fw"))
    )
    return (
        flagged.groupBy(F.col("iso_year").cast("int").alias("iso_year"), F.col("iso_week").cast("int").alias("iso_week"))
        .agg(
            F.count(F.when(F.col("is_new"), 1)).alias("new_users"),
            F.count(F.when(~F.col("is_new"), 1)).alias("returning_users"),
        )
        .withColumn("active_users", F.col("new_users") + F.col("returning_users"))
    )


def retention_cohorts(play_log: DataFrame) -> DataFrame:
    active = play_log.where(has_user("userid"))
    reg = (
        active.where(F.col("registration").isNotNull())
        .groupBy("userid")
        .agg(F.min("registration").alias("registration"))
    )
    reg_ms = F.col("registration").cast("decimal(38,6)").cast("bigint")
    cohorts = reg.select(
        "userid",
        F.date_format(epoch_ms_to_start_time(reg_ms), "yyyy-MM").alias("cohort_month"),
        (F.year(epoch_ms_to_start_time(reg_ms)) * 12 + F.month(epoch_ms_to_start_time(reg_ms))).alias("_cm"),
    )
    st = epoch_ms_to_start_time("ts")
    months = active.select("userid", (F.year(st) * 12 + F.month(st)).alias("_am")).distinct()
    joined = months.join(cohorts, "userid")
    per_offset = joined.groupBy(
        "cohort_month", (F.col("_am") - F.col("_cm")).cast("int").alias("month_offset")
    ).agg(F.countDistinct("userid").alias("active_users"))
    sizes = joined.groupBy("cohort_month").agg(F.countDistinct("userid").alias("cohort_size"))
    return per_offset.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "active_users",
        "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def churned_users(play_log: DataFrame) -> DataFrame:
    active = play_log.where(has_user("userid")).withColumn("user_id", user_number("userid"))
    cancels = active.where(F.col("page") == F.lit("Cancellation Confirmation"))
    first = cancels.groupBy("user_id").agg(F.min("ts").alias("cancelled_ms"))
    level = (
        cancels.join(first, "user_id")
        .where(F.col("ts") == F.col("cancelled_ms"))
        .groupBy("user_id")
        .agg(F.max("level").alias("level_at_cancel"))
    )
    churned = first.join(level, "user_id")
    before = (
        active.join(churned.select("user_id", "cancelled_ms"), "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.when(_is_play() & (F.col("ts") < F.col("cancelled_ms")), 1)).alias("plays_before"),
            F.countDistinct(F.when(F.col("ts") <= F.col("cancelled_ms"), event_date("ts"))).alias(
                "active_days"
            ),
        )
    )
    return churned.join(before, "user_id", "left").select(
        "user_id",
        "cancelled_ms",
        "level_at_cancel",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
    )


def page_funnel(play_log: DataFrame) -> DataFrame:
    """Users reaching visit, play, upgrade page and submitted upgrade, in time order."""
    active = play_log.where(has_user("userid")).select("userid", "page", "ts")
    firsts = active.groupBy("userid").agg(
        F.min("ts").alias("t1"), F.min(F.when(_is_play(), F.col("ts"))).alias("t2")
    )

    def next_step(prev: DataFrame, prev_col: str, page: str, out: str) -> DataFrame:
        hits = active.where(F.col("page") == F.lit(page)).join(
            prev.where(F.col(prev_col).isNotNull()).select("userid", prev_col), "userid"
        )
        return (
            hits.where(F.col("ts") >= F.col(prev_col))
            .groupBy("userid")
            .agg(F.min("ts").alias(out))
        )

    t3 = next_step(firsts, "t2", "Upgrade", "t3")
    t4 = next_step(t3, "t3", "Submit Upgrade", "t4")
    counts = (
        firsts.agg(F.count("t1").alias("s1"), F.count("t2").alias("s2"))
        .unionByName(t3.agg(F.count("t3").alias("s3")), allowMissingColumns=True)
        .unionByName(t4.agg(F.count("t4").alias("s4")), allowMissingColumns=True)
        .agg(*[F.coalesce(F.max(f"s{i}"), F.lit(0)).alias(f"s{i}") for i in range(1, 5)])
    )
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"), F.col(f"s{i}").alias("users"))
            for i, name in enumerate(["visit", "play", "upgrade_page", "submit_upgrade"], start=1)
        ]
    )
    return counts.select(F.col("s1"), F.inline(steps)).select(
        "step",
        "step_name",
        F.col("users").cast("bigint").alias("users"),
        F.when(F.col("s1") > 0, F.col("users") / F.col("s1")).otherwise(F.lit(0.0)).alias("conversion"),
    )


def pseudonymised_plays(play_log: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Plays for outside analysts, without names, exact places, devices or exact times.

    ``user_key`` replaces the user id: the same in every export with the same
    secret, which is not part of it. Gender and state stay only where at least
    ``k`` users share the pair.
    """
    state = F.when(F.instr("location", ", ") > 0, F.substring_index("location", ", ", -1))
    plays = play_log.where(_is_play() & has_user("userid")).select(
        F.sha2(F.concat(F.lit(f"{secret}:"), "userid"), 256).alias("user_key"),
        F.date_trunc("hour", epoch_ms_to_start_time("ts")).cast("timestamp_ntz").alias("hour_start"),
        "level", F.struct("gender", state.alias("state")).alias("_pair"), "artist", "song",
    )
    users = plays.select("_pair", "user_key").distinct().groupBy("_pair").count()
    common = users.where(F.col("count") >= k).select("_pair", F.lit(True).alias("_common"))
    kept = [F.when(F.col("_common"), F.col(f"_pair.{c}")).alias(c) for c in ("gender", "state")]
    return plays.join(common, "_pair", "left").select("user_key", "hour_start", "level", *kept, "artist", "song")


def sample_plays_by_level(play_log: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of plays: each play kept independently with ``fraction``.

    Keeping each row with the same probability samples every level (null
    included) at that rate separately. The draw hashes the seed with the row's
    place in its input file, so it does not depend on how the files are split
    among tasks; ``play_log`` must be read from Parquet files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    drawn = F.pmod(place, F.lit(1 << 53)) / F.lit(float(1 << 53))
    return play_log.where((F.col("page") == "NextSong") & (drawn < fraction)).select(*PLAY_LOG_COLUMNS)
