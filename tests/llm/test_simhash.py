import random

import numpy as np
import pytest
import xxhash

from tunedeck.llm.simhash import fingerprint, simhash_groups, tile_links


def _plain_fingerprint(text, n):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(items, radius):
    """Brute force over all pairs of (id, fingerprint)."""
    root = {i: i for i, _ in items}
    find = lambda x: x if root[x] == x else find(root[x])
    for i, a in items:
        for j, b in items:
            if j < i and (a ^ b).bit_count() <= radius:
                lo, hi = sorted((find(i), find(j)))
                root[hi] = lo
    return {i: find(i) for i, _ in items}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ÄB É x y\tZ", "a b c d", "a b c d " * 50, "x " * 9000 + "end"])
def test_fingerprint(text):
    assert fingerprint(text, 4) % 2**64 == _plain_fingerprint(text, 4)


def test_tile_links_connect_what_all_pairs_connect():
    rng = random.Random(5)
    for trial in range(60):
        centre = rng.getrandbits(64)
        near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(60)}
        by_count = {}
        for x in near:
            by_count.setdefault(x.bit_count(), []).append(x)
        counts = sorted(by_count)
        a, b = rng.choice(counts), rng.choice(counts)
        x, y = by_count[a], by_count[b]
        got = tile_links(np.array(x, "<u8"), None if a == b else np.array(y, "<u8"), 4)
        nodes = x if a == b else x + y
        crossed = [(i, j) for i in range(len(nodes)) for j in range(i) if (nodes[i] ^ nodes[j]).bit_count() <= 4 and (a == b or (i >= len(x)) != (j >= len(x)))]
        assert _classes(len(nodes), zip(*map(list, got))) == _classes(len(nodes), crossed)


def _classes(n, links):
    root = list(range(n))
    find = lambda x: x if root[x] == x else find(root[x])
    for i, j in links:
        lo, hi = sorted((find(i), find(j)))
        root[hi] = lo
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("tile_rows", [3, 65_536])
def test_groups_equal_brute_force(spark, tile_rows):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  ", "one two"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(5, 400))
        texts += [" ".join(base)] * 2
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = [(i * 7, t, "clash", 0) for i, t in enumerate(texts)]
    got = simhash_groups(spark.createDataFrame(docs, "doc_id long, text string, fp string, component_id int"), 4, 4, tile_rows).collect()
    want = _plain_components([(i, _plain_fingerprint(t, 4)) for i, t, *_ in docs], 4)
    assert len(got) == len(docs) and {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(docs)


def test_null_and_repeated_ids_leave_links_as_they_are(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(300)}" for _ in range(300)]
        texts += [" ".join(base), " ".join([*base[:-1], "changed"])]
    docs = [(None if i % 3 == 0 or i < 4 else i // 2 * 2 % 50, t) for i, t in enumerate(texts)]
    prints = [_plain_fingerprint(t, 4) for t in texts]
    root = _plain_components([(f, f) for f in sorted(set(prints))], 4)
    least = {}
    for (doc_id, _), f in zip(docs, prints):
        least[root[f]] = min((i for i in (least.get(root[f]), doc_id) if i is not None), default=None)
    got = simhash_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4, 4).collect()
    want = [(doc_id, f, least[root[f]]) for (doc_id, _), f in zip(docs, prints)]
    assert len(least) < len(set(prints)) and None in least.values()
    assert sorted(map(str, ((r.doc_id, r.fp % 2**64, r.component_id) for r in got))) == sorted(map(str, want))


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
