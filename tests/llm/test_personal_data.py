"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import pytest

from tunedeck.llm.personal_data import (
    KINDS, SpanField, document_personal_data, find_personal_data, fit_field, passes_luhn, pattern_spans, train_field,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if keep:
                found.append((m.start(), i, m.end()))
    return sorted(found)


def test_patterns_equal_plain_searches():
    rng = random.Random(2)
    pieces = ["4539 1488 0343 6467", "+1 (017) 555-7713", "97.51.17.173", "a.b@c.de", "@", ".", " ", "-", "+", "(", "7", "12", "255", "x", "@d.e", "é", "\n", "4539148803436467"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pattern_spans(text) == _plain(text), text


def test_luhn():
    assert passes_luhn("4539148803436467") and not passes_luhn("4539148803436468") and passes_luhn("79927398713")


def _labellings(spans):
    for n in range(len(spans) + 1):
        for chosen in itertools.combinations(sorted(spans), n):
            if all(a[0][2] <= b[0][0] for a, b in itertools.pairwise(chosen)):
                yield chosen


def test_field_equals_enumeration():
    rng = random.Random(4)
    for _ in range(150):
        keys = {(a, rng.randrange(4), a + rng.randint(1, 6)) for a in rng.choices(range(12), k=rng.randint(1, 8))}
        spans = [(k, (f"f{rng.randrange(5)}",)) for k in sorted(keys)]
        weights = {f"f{i}": rng.gauss(0, 2) for i in range(5)} | {f"{a} then {b}": rng.gauss(0, 1) for a in range(-1, 4) for b in range(4)}
        field, scores, features = SpanField(weights), {}, {}
        for chosen in _labellings(spans):
            kinds = [-1, *(s[1] for s, _ in chosen)]
            seen = [f for _, fs in chosen for f in fs] + [f"{a} then {b}" for a, b in itertools.pairwise(kinds)]
            scores[tuple(s for s, _ in chosen)] = sum(weights[f] for f in seen)
            features[tuple(s for s, _ in chosen)] = seen
        best = field.best([(s, field.score(f)) for s, f in spans])
        assert scores[tuple(best)] == pytest.approx(max(scores.values()))
        total = sum(map(math.exp, scores.values()))
        for feature, share in field.expected(spans).items():
            assert share == pytest.approx(sum(math.exp(scores[c]) * features[c].count(feature) for c in scores) / total)
    assert fit_field([]).weights == {}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    words = "the of report near office please write and call again server from".split()

    def some(n):
        return " ".join(rng.choices(words, k=n))

    rows = []
    for i in range(300):
        made = [
            f"{rng.choice(words)}.{i}@mail{i % 9}.example.com", f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
            ".".join(str(rng.randrange(256)) for _ in range(4)), str(rng.randrange(10**15, 10**16)),
        ]
        rows.append((i, f"{some(9)} {made[i % 4]} {some(9)}"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_field_finds_other_forms(spark, corpus):
    field = train_field(corpus)
    texts = {
        "write to jo dot doe at example dot org please": ["email"], "jo (at) example (dot) com": ["email"], "call (212) 555-0134 now": ["phone"],
        "card 4539.1488.0343.6467 it is": ["card"], "from 2018-11-01 to 2019-01-31": [], "pi is 3.14159265358979": [], "see you at www.example.com": [],
        "mail a.b@c.de or 10.0.0.1": ["email", "ip"], "": [], None: [], "7" * 50_000: [], "x@" * 20_000: [],
    }
    frame = spark.createDataFrame([(t, 1) for t in texts] * 2, "text string, spans int")
    rows = find_personal_data(frame, field).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert [s.kind for s in r.spans] == texts[r.text], r.text


def test_whole_table(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_personal_data(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = _plain(texts[r.doc_id])
        written = [f"{KINDS[k]}:{s}:{e}" for s, k, e in base]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in base) for i in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(",")) or not written


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_personal_data(spark, str(tmp_path)).count() == 0
