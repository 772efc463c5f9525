"""Turns raw documents into training tokens, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold a benchmark item go, and what is left is tokenised. Each stage takes
``(spark, docs, folder)``, where ``folder`` holds the tables it needs besides,
and its result is stored before the next one starts.

Stages decide on rows, not on ids: rows with a null or repeated ``doc_id`` are
documents like any other, and of equal rows one stays. Null and empty texts are
near duplicates of each other. Columns besides doc_id, text, lang and source are
carried along until the last stage. No documents give none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.llm.bpe import decode_tokens, encode_text
from tunedeck.llm.decontaminate import find_benchmark_items
from tunedeck.llm.simhash import simhash_groups
from tunedeck.llm.toxicity import THRESHOLD, held_out, score_toxicity, train_toxicity
from tunedeck.session import stored
from tunedeck.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = train_toxicity(docs, read_input(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model, score="_toxicity").where(F.col("_toxicity") < THRESHOLD).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Documents stored with a number of their own in ``_row``."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents but for those whose number is a ``doc_id`` of ``rows``."""
    gone = stored(rows.select(F.col("doc_id").alias("_row")).distinct(), "dropped-rows")
    return docs.join(gone, "_row", "left_anti").drop("_row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group within four bits, over four-word shingles."""
    rows = numbered(docs)
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, radius=4)
    return without(rows, groups.where("doc_id <> component_id")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    leaks = find_benchmark_items(rows.select(F.col("_row").alias("doc_id"), "text"), read_input(spark, folder, "benchmark"))
    return without(rows, leaks).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = decode_tokens(encode_text(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    same = F.col("data") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
