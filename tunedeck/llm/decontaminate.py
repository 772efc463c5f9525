"""Finds benchmark items inside documents, word for word or nearly so.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint over its word shingles. An index over blocks of the fingerprints'
bits finds all items within a radius, and the windows found are verified by the
exact similarity of their shingles, weighted by how often each occurs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Items of similarity 0.8 differ in about 10 of 64 bits; 20 leaves more than three standard deviations.
RADIUS = 20
ITEMS_AT_ONCE = 20_000
FOUND = "doc_id long, item_id long, similarity double, first_word int, n_words int"

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _word_hash(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word.encode()) | 1


def _shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """One well-mixed hash for each run of ``n`` word hashes."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for i in range(n):
        mixed = (mixed ^ hashes[i : i + count]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each run of ``length`` shingles that begins at one of ``starts``."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    set_in_most = 2 * (sums[starts + length] - sums[starts]) > length
    return np.packbits(set_in_most, axis=1, bitorder="little").view("<u8")[:, 0]


class HammingIndex:
    """All fingerprints within ``radius`` bits: cut into radius + 1 blocks, two such fingerprints share one."""

    def __init__(self, fingerprints: np.ndarray, radius: int = RADIUS):
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self._blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self._fingerprints, self._radius, self._sorted = fingerprints, radius, []
        for shift, mask in self._blocks:
            block = fingerprints >> shift & mask
            order = np.argsort(block, kind="stable")
            self._sorted.append((block[order], order))

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions (in asked, in the index) of every pair within the radius, each once."""
        pairs = [np.empty(0, np.int64)]
        for (shift, mask), (block, order) in zip(self._blocks, self._sorted):
            first = np.searchsorted(block, asked >> shift & mask, "left")
            count = np.searchsorted(block, asked >> shift & mask, "right") - first
            row = np.repeat(np.arange(len(asked)), count)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found = order[np.repeat(first, count) + within]
            close = np.bitwise_count(asked[row] ^ self._fingerprints[found]) <= self._radius
            pairs.append(row[close] * len(order) + found[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


class BenchmarkIndex:
    """Benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float = SIMILARITY, radius: int = RADIUS):
        self._similarity = similarity
        self._hash_of: dict[str, int] = {}
        groups = defaultdict(list)
        for item_id, text in items:
            words = _words(text)
            if words:
                self._hash_of.update((w, _word_hash(w)) for w in words)
                groups[len(words)].append((item_id, np.array([self._hash_of[w] for w in words], np.uint64)))
        self._groups, of_shingle = {}, defaultdict(lambda: defaultdict(set))
        for length, group in groups.items():
            n = min(SHINGLE_WORDS, length)
            shingles = [_shingles(hashes, n) for _, hashes in group]
            prints = np.concatenate([_fingerprints(s, np.array([0]), len(s)) for s in shingles])
            self._groups[length] = ([i for i, _ in group], [Counter(s.tolist()) for s in shingles], HammingIndex(prints, radius))
            for s in shingles:
                for value in s.tolist():
                    of_shingle[n][value].add(length)
        self._lengths_of = {n: dict(lengths) for n, lengths in of_shingle.items()}
        self._known = {n: np.sort(np.array(list(lengths), np.uint64)) for n, lengths in of_shingle.items()}

    def find(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item id, similarity, first word, words) of the best window for every item found."""
        words = _words(text)
        known = np.fromiter(map(self._hash_of.get, words, [0] * len(words)), np.uint64, len(words))
        starts = defaultdict(set)
        for n, values in self._known.items():
            if n > len(words) or n < SHINGLE_WORDS and n != len(words):
                continue
            # Only a window that shares a shingle with an item can be similar to it.
            full = np.flatnonzero(np.convolve(known == 0, np.ones(n, int), "valid") == 0)
            if not len(full):
                continue
            shingles = _shingles(known, n)[full]
            at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
            for position, value in zip(full[values[at] == shingles].tolist(), shingles[values[at] == shingles].tolist()):
                for length in self._lengths_of[n][value]:
                    last = max(0, len(words) - length)
                    starts[length].update(range(max(0, min(position + n - length, last)), min(position, last) + 1))
        if not starts:
            return []
        hashes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
        best: dict[int, tuple[float, int, int]] = {}
        for length, begins in sorted(starts.items()):
            ids, counters, index = self._groups[length]
            n, size = min(SHINGLE_WORDS, length), min(length, len(words))
            shingles, windows = _shingles(hashes, n), np.array(sorted(begins))
            for i in range(0, len(windows), 4096):
                part = windows[i : i + 4096]
                low = int(part[0])
                span = shingles[low : int(part[-1]) + size - n + 1]
                row, item = index.near(_fingerprints(span, part - low, size - n + 1))
                for start, k in zip(part[row].tolist(), item.tolist()):
                    similarity = _weighted_similarity(shingles[start : start + size - n + 1], counters[k])
                    if similarity >= self._similarity and similarity > best.get(ids[k], (0.0,))[0]:
                        best[ids[k]] = (similarity, start, size)
        return [(item_id, *found) for item_id, found in best.items()]


def _weighted_similarity(window: np.ndarray, item: Counter) -> float:
    """Shared over total weight of two bags of shingles, a shingle weighing as often as it occurs."""
    held = Counter(window.tolist())
    shared = sum(min(count, item[value]) for value, count in held.items() if value in item)
    return shared / (len(window) + item.total() - shared)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, items_at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item (item_id, text) found in it.

    Words are compared in lower case, without punctuation. ``first_word`` and
    ``n_words`` give the most similar window, the first of equals. Null and
    empty texts hold nothing, and an item without words is never found. An item of
    fewer than five words, such as a name, is found only where it is the whole text. Of items
    that share an id, the best window counts. The documents are read once for
    every ``items_at_once`` items, which bounds what executors are sent.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("item_id is not null")
    passes = max(1, math.ceil(items.count() / items_at_once))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator()
        index = spark.sparkContext.broadcast([tuple(r) for r in part])

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = BenchmarkIndex(index.value, similarity)
            for batch in batches:
                rows = [
                    (doc.as_py(), *hit) for doc, text in zip(batch.column(0), batch.column(1)) for hit in known.find(text.as_py())
                ]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                columns = zip(*rows) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in FOUND.split(", ")])

        hits = docs.mapInArrow(search, FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the passage's place and similarity."""
    return find_benchmark_items(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
