"""Catalogue quality: repeated files, conflicting ids, unknown years, empty
locations, missing coordinates, artists listed under several names, and plays
that miss their song by spelling only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunedeck import schemas
from tunedeck.operators.conform import truncate_to_whole
from tunedeck.operators.star import plays
from tunedeck.session import ship_package

CATALOGUE_COLUMNS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
)

# Metric names of the quality report, in report order.
QUALITY_METRICS = (
    "records", "distinct_records", "repeated_records", "distinct_song_ids",
    "conflicting_song_ids", "unknown_year", "empty_location", "missing_coordinates",
    "renamed_artists",
)


def catalogue_quality_report(song_catalog: DataFrame) -> DataFrame:
    """One (metric, n) row per defect count; rows compare with nulls equal."""
    cat = song_catalog.select(*CATALOGUE_COLUMNS)
    base = cat.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("song_id").alias("distinct_song_ids"),
        F.count(F.when(F.col("year") == 0, 1)).alias("unknown_year"),
        F.count(F.when(F.col("artist_location") == F.lit(""), 1)).alias("empty_location"),
        F.count(
            F.when(F.col("artist_latitude").isNull() | F.col("artist_longitude").isNull(), 1)
        ).alias("missing_coordinates"),
    )
    distinct_rows = cat.groupBy(*CATALOGUE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    distinct_stats = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_records"))
    conflicting = (
        distinct_rows.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("_v"))
        .where(F.col("_v") >= 2)
        .agg(F.count(F.lit(1)).alias("conflicting_song_ids"))
    )
    renamed = (
        cat.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.countDistinct("artist_name").alias("_names"))
        .where(F.col("_names") >= 2)
        .agg(F.count(F.lit(1)).alias("renamed_artists"))
    )
    stacked = (
        base.unionByName(distinct_stats, allowMissingColumns=True)
        .unionByName(conflicting, allowMissingColumns=True)
        .unionByName(renamed, allowMissingColumns=True)
    )
    one = stacked.agg(
        *[
            F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
            for c in stacked.columns
        ]
    ).withColumn("repeated_records", F.col("records") - F.col("distinct_records"))
    metrics = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("n")) for m in QUALITY_METRICS]
    )
    return one.select(F.inline(metrics))


def artist_name_variants(song_catalog: DataFrame) -> DataFrame:
    """Artist ids with two or more distinct names, names sorted by code points."""
    pairs = (
        song_catalog.where(F.col("artist_name").isNotNull())
        .select("artist_id", "artist_name")
        .distinct()
    )
    return (
        pairs.groupBy("artist_id")
        .agg(F.array_sort(F.collect_list("artist_name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("int"))
        .where(F.col("n_names") >= 2)
    )


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Texts in composed Unicode form, for which Spark has no function."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _spelling(text: str) -> Column:
    """A text without regard to case, Unicode form and white space at its ends."""
    return F.regexp_replace(F.lower(_composed(text)), r"(?U)^\s+|\s+$", "")


def recover_missed_matches(play_log: DataFrame, song_catalog: DataFrame, max_gap: float = 2.0) -> DataFrame:
    """The catalogue song of plays that miss an exact match by spelling or length only.

    Plays are counted per (artist, song, length) first, so the hot song is one row
    in the joins. Of several songs that fit, the nearest in length is taken.
    """
    ship_package(play_log.sparkSession)

    def whole(length: str) -> Column:
        return truncate_to_whole(F.col(length), schemas.WHOLE)

    known = plays(play_log).where("artist is not null and song is not null and length is not null")
    counts = known.groupBy("artist", "song", "length").agg(F.count("*").alias("plays")).withColumn("_whole", whole("length"))
    exact = song_catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), whole("duration").alias("_whole"))
    missed = counts.join(exact, ["artist", "song", "_whole"], "left_anti")
    songs = song_catalog.select("artist_name", "title", "duration", "song_id", "artist_id").distinct()
    fits = missed.withColumns({"_artist": _spelling("artist"), "_song": _spelling("song")}).join(
        songs.withColumns({"_artist": _spelling("artist_name"), "_song": _spelling("title")}), ["_artist", "_song"]
    )
    nearest = F.min(F.struct(F.abs(F.col("length") - F.col("duration")).alias("gap_s"), "song_id", "artist_id"))
    return (
        fits.where(F.abs(F.col("length") - F.col("duration")) <= max_gap)
        .groupBy("artist", "song", "length", "plays")
        .agg(nearest.alias("_best"))
        .select("artist", "song", "length", "_best.song_id", "_best.artist_id", "_best.gap_s", "plays")
    )
