"""Toxicity scores from a linear classifier over character n-grams.

Features are n-grams that toxic examples hold clearly more often than clean ones,
each scaled by its naive Bayes log-count ratio (Wang and Manning, "Baselines and
Bigrams", 2012); a logistic regression weighs them. A text is judged by its
strongest passage, a few words long: a long text has more places to look at, but
gathers no score from hints that lie far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.session import ensure_checkpoint_dir, ship_package
from tunedeck.sources.inputs import read_input

NGRAMS = (5, 6, 7)
PASSAGE = 32
MAX_EXAMPLES = 20_000
# By how many standard errors an n-gram's share must be higher in toxic examples.
MIN_Z = 5.0
THRESHOLD = 0.7
_SIEVE_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted 64-bit hashes of the chosen n-grams, their log-count ratios and their weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def sieve(self) -> np.ndarray:
        """Marks the leading bits of the chosen hashes, so that most n-grams are passed over at once."""
        marks = np.zeros(1 << _SIEVE_BITS, bool)
        marks[self.grams >> np.uint64(64 - _SIEVE_BITS)] = True
        return marks


def ngram_hashes(text: str | None) -> Iterator[np.ndarray]:
    """Per length, the hashes of all character n-grams of the lower-cased text, by place."""
    codes = np.frombuffer(f" {text or ''} ".lower().replace("\n", " ").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    grams = codes
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            return
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in NGRAMS:
            yield grams * np.uint64(0xD6E8FEB86659FD93)


def _find(grams: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash would be in the sorted ``grams``, and whether it is there."""
    if not len(grams):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    which = np.minimum(np.searchsorted(grams, hashes), len(grams) - 1)
    return which, grams[which] == hashes


def strongest_passage(text: str | None, grams: np.ndarray, ratios: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """The chosen n-grams, by number, in the passage where their log-count ratios add up to most."""
    places, found = [], []
    for hashes in ngram_hashes(text):
        at = np.flatnonzero(sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
        which, same = _find(grams, hashes[at])
        places.append(at[same])
        found.append(which[same])
    if not sum(map(len, found)):
        return np.empty(0, np.int64)
    place, which = np.concatenate(places), np.concatenate(found)
    order = np.argsort(place, kind="stable")
    place, which = place[order], which[order]
    total = np.concatenate([[0.0], np.cumsum(ratios[which])])
    ends = np.searchsorted(place, place + PASSAGE)
    best = int(np.argmax(total[ends] - total[: len(place)]))
    return np.unique(which[best : ends[best]])


def _counted(chosen: np.ndarray | None = None):
    """Counts in how many texts of a task each n-gram occurs: all of them, or the ``chosen`` ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(np.concatenate([np.empty(0, np.uint64), *ngram_hashes(t.as_py())])) for t in batch.column(0)]
            grams = np.concatenate([np.empty(0, np.uint64), *(h if chosen is None else h[_find(chosen, h)[1]] for h in held)])
            grams, texts = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(texts)], names=["gram", "texts"])

    return count


def _by_gram(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and their counts."""
    table = counts.toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], table["texts"].to_numpy()[order].astype(float)


def _fit(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty on sparse rows, by Adam steps over all of them."""
    weights, values = np.zeros(len(scale) + 1), scale[columns]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        slope = np.append(np.bincount(columns, values * error[rows], len(scale)), error.sum()) / len(labels)
        slope[:-1] += 1e-4 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1] * scale, float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learns from documents (doc_id, text) and labels (doc_id, toxic as 0 or 1).

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id. All n-grams count whose share in toxic examples is at least
    ``MIN_Z`` standard errors higher than in clean ones. Without both classes
    among the examples, every text scores the share of toxic ones (0 if there are
    none). Copies of a text with the same label are one example.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    examples = examples.select("text", "toxic").distinct().repartition(min(parts, 16)).checkpoint()
    totals = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    nothing = np.empty(0, np.uint64), np.empty(0), np.empty(0)
    share = toxic / max(1, toxic + clean)
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if not toxic or not clean:
        return ToxicityModel(*nothing, prior)

    def texts_with(label: int, grams: np.ndarray | None = None) -> DataFrame:
        counts = examples.where(F.col("toxic") == label).select("text").mapInArrow(_counted(grams), "gram long, texts long")
        return counts.groupBy("gram").agg(F.sum("texts").alias("texts"))

    def z(p, q):
        both = (p + q) / (toxic + clean)
        return (p / toxic - q / clean) / np.sqrt(both * (1 - both) * (1 / toxic + 1 / clean) + 1e-300)

    # An n-gram in fewer toxic texts than this could not stand out even if no clean text had it.
    least = int(np.argmax(z(np.arange(1, toxic + 1), 0) >= MIN_Z)) + 1
    in_toxic = texts_with(1).where(F.col("texts") >= least)
    grams, p = _by_gram(in_toxic)
    q = np.zeros_like(p)
    also_clean, texts = _by_gram(texts_with(0, grams))
    q[np.searchsorted(grams, also_clean)] = texts
    stands_out = z(p, q) >= MIN_Z
    grams, p, q = grams[stands_out], p[stands_out], q[stands_out]
    if not len(grams):
        return ToxicityModel(*nothing, prior)
    ratios = np.log((p + 1) / (toxic + 2)) - np.log((q + 1) / (clean + 2))
    sieve = ToxicityModel(grams, ratios, ratios, 0.0).sieve()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [strongest_passage(t.as_py(), grams, ratios, sieve) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1)], names=["columns", "toxic"])

    table = examples.mapInArrow(select, "columns array<int>, toxic int").toArrow()
    columns = table["columns"].combine_chunks()
    lengths = np.diff(columns.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    weights, bias = _fit(rows, columns.flatten().to_numpy(), ratios, table["toxic"].to_numpy().astype(float))
    return ToxicityModel(grams, ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds a score from 0 to 1, higher for texts likelier toxic; other columns stay.

    Null and empty texts get the score of a text without features. Repeated rows
    score alike, and no rows give none. A column already named like ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the bounded examples make it

    @F.arrow_udf("double")
    def score_of(texts: pa.Array) -> pa.Array:
        m = shared.value
        sieve, sums = m.sieve(), np.full(len(texts), m.bias)
        if len(m.grams):
            for i, t in enumerate(texts):
                sums[i] += m.weights[strongest_passage(t.as_py(), m.grams, m.ratios, sieve)].sum()
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

    return docs.withColumn(score, score_of(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from training: a third of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; learns from the labels of documents that are not held out."""
    docs = read_input(spark, folder, "documents")
    model = train_toxicity(docs, read_input(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
