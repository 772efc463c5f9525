import random
import re
from collections import Counter

import numpy as np

from tunedeck.llm.decontaminate import BenchmarkIndex, HammingIndex, find_benchmark_items

RNG = random.Random(11)
WORDS = [f"w{i}" for i in range(60)]
ITEMS = [(i, " ".join(RNG.choices(WORDS, k=RNG.randrange(6, 60)))) for i in range(15)] + [(90, "two words"), (91, ""), (92, None), (93, "?!")]


def _bag(words, n):
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


def _plain(text, items):
    """Brute force: every window of an item's length, by exact similarity alone."""
    words, found = re.findall(r"\w+", (text or "").lower()), {}
    for item_id, item in items:
        target = re.findall(r"\w+", (item or "").lower())
        if len(target) < 5 and len(target) != len(words):
            continue
        n, best = min(5, len(target)), 0
        starts = range(max(1, len(words) - len(target) + 1)) if set(target) & set(words) else []
        for s in starts:
            a, b = _bag(words[s : s + len(target)], n), _bag(target, n)
            best = max(best, (a & b).total() / (a | b).total())
        if best >= 0.8:
            found[item_id] = best
    return found


def _texts():
    texts = [None, "", "two WORDS", "w1 " * 3000]
    for i in range(60):
        words = RNG.choices(WORDS, k=RNG.randrange(0, 80))
        item = RNG.choice(ITEMS[:15])[1].split()
        for _ in range(i % 4):
            item[RNG.randrange(len(item))] = "edited"
        texts.append(" ".join(words) + "\n" + ", ".join(item).upper() + " " + " ".join(words[:9]))
    return texts


def test_finds_what_brute_force_finds():
    index, n_found = BenchmarkIndex(ITEMS), 0
    for text in _texts():
        got = {i: s for i, s, *_ in index.find(text)}
        want = _plain(text, ITEMS)
        assert got.keys() == want.keys() and all(abs(got[i] - want[i]) < 1e-9 for i in got)
        n_found += len(got)
    assert n_found > 10


def test_short_items_are_found_only_as_whole_texts():
    index = BenchmarkIndex([(1, "Paris"), (2, "the capital of France"), (3, "What is the capital of France?")])
    found = lambda text: [i for i, *_ in index.find(text)]
    assert found("paris!") == [1] and found("The capital of France.") == [2]
    assert found("We went to Paris, the capital of France, last year.") == []
    assert found("Asked: what is the capital of France? Paris.") == [3]


def test_hamming_index_finds_every_near_fingerprint():
    rng = np.random.default_rng(2)
    held = rng.integers(0, 2**63, 300, np.uint64)
    asked = held[:50] ^ np.uint64(0b1011) << rng.integers(0, 60, 50, np.uint64)
    got = set(zip(*map(np.ndarray.tolist, HammingIndex(held, 3).near(asked))))
    assert got == {(i, j) for i, a in enumerate(asked.tolist()) for j, b in enumerate(held.tolist()) if (a ^ b).bit_count() <= 3}


def test_any_number_of_passes_gives_the_same_rows(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(_texts())], "doc_id long, text string, item_id int, n_words string")
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, doc_id string")
    once = sorted(find_benchmark_items(docs, items).collect())
    assert once and once == sorted(find_benchmark_items(docs, items, items_at_once=9).collect())
    assert find_benchmark_items(docs, items.limit(0)).count() == find_benchmark_items(docs.limit(0), items).count() == 0
