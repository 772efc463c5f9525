"""Questions over the star schema: top-k songs, artists and users, the denormalised
star join, key audits and catalogue-match quality.

Counting always happens on the fact before labels are attached, so a dimension
key that repeats (two spellings of an artist, two levels of a user) can never
multiply plays. Aggregates are partial/final hash aggregates; top-k uses a
bounded take-ordered, never a global sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunedeck.operators.star import (
    build_artist,
    build_song,
    build_songplay,
    build_users,
    calendar_parts,
    held_in_memory,
    one_row_per_key,
    plays,
)


def _top_k(counts: DataFrame, key: str, k: int) -> DataFrame:
    return counts.orderBy(F.desc("plays"), F.asc(key)).limit(k)


def _labels_for(dim: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Least dimension row per key, for the k keys of a top-k result only.

    The semi-join against the k-row result (a proven size bound) is broadcast, so
    only the winners' dimension rows are aggregated.
    """
    wanted = dim.join(F.broadcast(top.select(key)), key, "left_semi")
    return one_row_per_key(wanted, key)


def most_played_song(songplay: DataFrame, song: DataFrame, k: int = 1) -> DataFrame:
    counts = (
        songplay.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = _top_k(counts, "song_id", k)
    labels = _labels_for(song, top, "song_id").select("song_id", "title")
    return (
        top.join(F.broadcast(labels), "song_id", "left")
        .select("song_id", "title", "plays")
        .orderBy(F.desc("plays"), F.asc("song_id"))
    )


def most_popular_artist(songplay: DataFrame, artist: DataFrame, k: int = 1) -> DataFrame:
    counts = (
        songplay.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = _top_k(counts, "artist_id", k)
    labels = _labels_for(artist, top, "artist_id").select("artist_id", "name")
    return (
        top.join(F.broadcast(labels), "artist_id", "left")
        .select("artist_id", "name", "plays")
        .orderBy(F.desc("plays"), F.asc("artist_id"))
    )


def most_active_users(songplay: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        songplay.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    top = _top_k(counts, "user_id", k)
    labels = _labels_for(users, top, "user_id").select("user_id", "first_name", "last_name")
    return (
        top.join(F.broadcast(labels), "user_id", "left")
        .select("user_id", "first_name", "last_name", "plays")
        .orderBy(F.desc("plays"), F.asc("user_id"))
    )


def closing_questions(songplay: DataFrame, song: DataFrame, artist: DataFrame, users: DataFrame) -> DataFrame:
    """The most played song, the most popular artist and the ten most active users, as one ranked list."""
    name = F.concat("first_name", F.lit(" "), "last_name")
    answers = [
        ("most_played_song", most_played_song(songplay, song), "song_id", F.col("title")),
        ("most_popular_artist", most_popular_artist(songplay, artist), "artist_id", F.col("name")),
        ("most_active_users", most_active_users(songplay, users), "user_id", name),
    ]
    ranked = [
        top.select(
            F.lit(question).alias("question"), F.row_number().over(Window.orderBy(F.desc("plays"), key)).alias("rank"),
            F.col(key).cast("string").alias("id"), label.alias("label"), "plays",
        )
        for question, top, key, label in answers  # each ranks ten rows at most
    ]
    return ranked[0].unionByName(ranked[1]).unionByName(ranked[2])


def star_join(stg_events: DataFrame, stg_songs: DataFrame) -> DataFrame:
    """Every fact row with user, song, artist and calendar attributes, never multiplied.

    Each dimension is first cut to one row per key, so the left joins keep the
    fact's row count. Song and artist labels are attached to the catalogue before
    plays are matched with it, so the fact is shuffled for the match and for the
    users at most, and never sorted. Calendar parts are a pure function of start_time.
    """
    u = one_row_per_key(build_users(stg_events), "user_id").select("user_id", "first_name", "last_name", "gender")
    s = one_row_per_key(build_song(stg_songs), "song_id").select(
        "song_id", F.struct("title", F.col("year").alias("song_year"), "duration").alias("_song")
    )
    a = one_row_per_key(build_artist(stg_songs), "artist_id").select(
        "artist_id", F.struct(F.col("name").alias("artist_name"), F.col("location").alias("artist_location")).alias("_artist")
    )
    labelled = stg_songs.join(s, "song_id", "left").join(a, "artist_id", "left")
    joined = build_songplay(stg_events, labelled, keep=("_song", "_artist")).join(held_in_memory(u), "user_id", "left")
    return joined.select(
        "songplay_id", "start_time", "user_id", "first_name", "last_name", "gender", "level",
        "song_id", "_song.title", "_song.song_year", "_song.duration", "artist_id", "_artist.artist_name",
        "_artist.artist_location", "session_id", "location", "user_agent", *calendar_parts("start_time"),
    )


def primary_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Declared keys held by more than one row: (table_name, key_value, n_rows)."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "n_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, combined into one result."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALUES_PER_TASK = 1_000_000  # about 100 MB of distinct values to count
HOT_VALUE_SHARES = 64


def value_counts(rows: DataFrame, parts: int) -> DataFrame:
    """How often each value stands in each column, as (column_name, value, n).

    Values are dealt to ``parts`` tasks, so that what a task counts does not grow
    with the table. A frequent value is first counted in shares of its rows.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns]
    share = F.pmod(F.hash(*rows.columns), F.lit(HOT_VALUE_SHARES)).alias("_share")
    value = ("column_name", "value")
    shares = rows.select(share, F.inline(F.array(*cells))).repartition(parts, *value, "_share").groupBy(*value, "_share").agg(F.count("*").alias("n"))
    return shares.repartition(parts, *value).groupBy(*value).agg(F.sum("n").alias("n"))


def placement_key_report(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """How evenly each column would spread a table's rows over machines.

    ``top_rows`` are the rows with the column's most frequent value, which all land
    on one machine if rows are placed by it. ``keys`` names the column by which a
    table is placed.
    """
    parts = []
    for name, rows in tables.items():
        counts = value_counts(rows, rows.count() * len(rows.columns) // VALUES_PER_TASK + 1)
        no_value = F.col("value").isNull()
        parts.append(
            counts.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
                F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(no_value, F.col("n"))), F.lit(0)).alias("null_rows"),
                F.count("value").alias("distinct_values"), F.coalesce(F.max(F.when(~no_value, F.col("n"))), F.lit(0)).alias("top_rows"),
            ).withColumn("is_key", F.col("column_name") == keys.get(name, ""))
        )
    return reduce(DataFrame.unionByName, parts)


def _catalogue_key_counts(stg_songs: DataFrame) -> DataFrame:
    """Catalogue rows per match key (title, artist_name, whole duration)."""
    return (
        stg_songs.where(
            F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
        )
        .groupBy(
            F.col("title").alias("song"),
            F.col("artist_name").alias("artist"),
            F.col("duration").alias("length"),
        )
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def catalogue_match_report(stg_events: DataFrame, stg_songs: DataFrame) -> DataFrame:
    """Plays matched, unmatched and multiply matched, without building the fact.

    The catalogue is reduced to one row per match key with its multiplicity, so
    the join gives exactly one row per play and the fact's size follows as
    sum(max(1, matches)).
    """
    keys = _catalogue_key_counts(stg_songs)
    p = plays(stg_events).select("song", "artist", "length")
    per_play = p.join(keys, ["song", "artist", "length"], "left").select(
        F.coalesce(F.col("matches"), F.lit(0)).alias("m")
    )
    summary = per_play.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("m") >= 1, 1)).alias("matched_plays"),
        F.count(F.when(F.col("m") >= 2, 1)).alias("multi_matched_plays"),
        F.coalesce(F.sum(F.greatest(F.col("m"), F.lit(1))), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    play_keys = p.where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    ).distinct()
    matched_songs = (
        stg_songs.join(
            play_keys,
            (stg_songs.title == play_keys.song)
            & (stg_songs.artist_name == play_keys.artist)
            & (stg_songs.duration == play_keys.length),
            "left_semi",
        )
        .agg(F.countDistinct("song_id").alias("matched_songs"))
    )
    # Combine the two one-row aggregates without a join: stack them, then take
    # the non-null value of each column.
    stacked = summary.unionByName(matched_songs, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return one.select(
        "plays",
        "matched_plays",
        (F.col("plays") - F.col("matched_plays")).alias("unmatched_plays"),
        "multi_matched_plays",
        "fact_rows",
        F.coalesce(F.col("matched_songs"), F.lit(0)).cast("bigint").alias("matched_songs"),
        F.when(F.col("plays") > 0, F.col("matched_plays") / F.col("plays"))
        .otherwise(F.lit(0.0))
        .alias("match_rate"),
    )


def song_listeners(songplay: DataFrame) -> DataFrame:
    """Plays and distinct listeners of every matched song."""
    return (
        songplay.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    )


def plays_by_release_decade(songplay: DataFrame, song: DataFrame) -> DataFrame:
    """Plays of catalogue songs by release decade; year 0 or null is an unknown decade.

    Plays are counted per song first, so the join to the song dimension handles
    one row per played song rather than one per play.
    """
    per_song = (
        songplay.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    years = one_row_per_key(song, "song_id").select("song_id", "year")
    decade = F.when(F.col("year").isNull() | (F.col("year") == 0), F.lit(None)).otherwise(
        (F.floor(F.col("year") / 10) * 10).cast("int")
    )
    return (
        per_song.join(years, "song_id", "left")
        .groupBy(decade.alias("decade"))
        .agg(F.sum("plays").cast("bigint").alias("plays"), F.count(F.lit(1)).alias("songs"))
    )


def unmatched_songs_top(stg_events: DataFrame, stg_songs: DataFrame, k: int = 20) -> DataFrame:
    """Most played (artist, song) pairs that no catalogue row matches."""
    keys = _catalogue_key_counts(stg_songs).select("song", "artist", "length")
    p = plays(stg_events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    unmatched = p.join(keys, ["song", "artist", "length"], "left_anti")
    counts = unmatched.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userid").alias("listeners")
    )
    return counts.orderBy(F.desc("plays"), F.asc("artist"), F.asc("song")).limit(k)
