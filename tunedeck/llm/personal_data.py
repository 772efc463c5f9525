"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Exact patterns find the usual written forms. A semi-Markov conditional random
field (Sarawagi and Cohen, 2004) adds others, such as "jo (at) example (dot) com"
or a number without its country code. It scores whole candidate spans, by their
shape, length, check digit and surroundings, and picks the best set of spans that
do not overlap, with their kinds, by dynamic programming over span ends. Spans
have a bounded length, so the work grows in proportion to the text.

It learns from the corpus itself: from spans that the patterns find, as they are
and rewritten in other forms, and from numbers that the patterns reject, dates and
decimals.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
MAX_TEXTS = 20_000
MAX_EXAMPLES = 2_000
# The most digit groups of a number, and words on each side of an at sign, that a span covers.
MOST_GROUPS = 8
MOST_WORDS = 6
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

Span = tuple[int, int, int]  # start, kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBER = re.compile(r"[0-9][0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+")
_AT = re.compile(r"@| ?[(\[] ?at ?[)\]] ?| at ", re.I)
_DOT = re.compile(r" ?[(\[] ?dot ?[)\]] ?| dot |\.", re.I)
_IN_WORDS = re.compile(r"[(\[ ](?:dot|DOT|at|AT) ?[)\] ]")
_WORD = re.compile(r"[\w%+-]+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[^\w+]*\Z")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual written forms, by start; those of one kind never overlap."""
    found: list[Span] = []
    if "@" in text:
        free = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, EMAIL, m.end()))
                free = m.end()
    for number in _NUMBER.finditer(text):
        at, end = number.span()
        for m in _IP.finditer(text, at, end):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append((m.start(), IP, m.end()))
        for m in _CARD.finditer(text, at, end):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), CARD, m.end()))
        if at and text[at - 1] == "+" and (m := _PHONE.match(text, at, end)) and 9 <= len(_digits(m[0])) <= 15:
            found.append((at - 1, PHONE, m.end()))
    return sorted(found)


def _number_candidates(text: str) -> Iterator[tuple[Span, list[str]]]:
    """Runs of digit groups that may be an address or number of some kind, with their features."""
    for number in _NUMBER.finditer(text):
        groups = [g.span() for g in _GROUP.finditer(text, *number.span())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for j in range(i, min(i + MOST_GROUPS, len(groups))):
                end = groups[j][1]
                digits += end - groups[j][0]
                if digits > 19:
                    break
                if digits < 7 and j - i != 3:
                    continue
                first = start - 1 if start and text[start - 1] in "+(" else start
                written = text[first:end]
                shape = _GROUP.sub(lambda g: str(len(g[0])), written)
                seen = [f"shape {shape}", f"digits {digits}", f"word {_word_before(text, first)}"]
                seen += ["more before"] * (i > 0) + ["more after"] * (j + 1 < len(groups))
                if digits >= 12:
                    yield (first, CARD, end), [*seen, f"luhn {passes_luhn(_digits(written))}"]
                if digits <= 15 and digits >= 7:
                    yield (first, PHONE, end), [*seen, f"plus {written[0] == '+'}"]
                if j - i == 3 and digits <= 12 and all(int(text[a:b]) <= 255 for a, b in groups[i : j + 1]):
                    yield (start, IP, end), seen


def _email_candidates(text: str) -> Iterator[tuple[Span, list[str]]]:
    """Word runs around an at sign, written as one or in words, with their features."""
    if "@" not in text and not _IN_WORDS.search(text):
        return
    for at in _AT.finditer(text):
        ends, end, dots = [], at.end(), []
        while len(ends) < MOST_WORDS and (word := _WORD.match(text, end)):
            end = word.end()
            if dots:
                ends.append((end, tuple(dots), len(word[0])))
            dot = _DOT.match(text, end)
            if not dot:
                break
            dots.append(dot[0].strip().lower())
            end = dot.end()
        if not ends:
            continue
        starts, start = [], at.start()
        for _ in range(MOST_WORDS):
            word = start
            while word > 0 and start - word < 64 and (text[word - 1].isalnum() or text[word - 1] in "_%+-"):
                word -= 1
            if word == start:
                break
            starts.append(word)
            before = text[max(0, word - 7) : word].lower()
            joint = next((d for d in (".", " dot ", " (dot) ", "(dot)", " [dot] ", "[dot]") if before.endswith(d)), None)
            if joint is None:
                break
            start = word - len(joint)
        sign = at[0].strip().lower()
        for i, start in enumerate(starts):
            for j, (end, dots, last) in enumerate(ends):
                seen = [f"sign {sign}", f"dots {' '.join(sorted(set(dots)))}", f"last {min(last, 7)}", f"word {_word_before(text, start)}"]
                seen += [f"sign {sign} dots {' '.join(sorted(set(dots)))}"]
                seen += ["more before"] * (i + 1 < len(starts)) + ["more after"] * (j + 1 < len(ends))
                yield (start, EMAIL, end), seen


def _word_before(text: str, at: int) -> str:
    m = _WORD_BEFORE.search(text, max(0, at - 24), at)
    return m[1].lower() if m else ""


def candidates(text: str) -> Iterator[tuple[Span, tuple[str, ...]]]:
    """All spans that the field may choose, with the features of each."""
    for span, seen in chain(_number_candidates(text), _email_candidates(text)):
        yield span, (f"{span[1]}", *(f"{span[1]} {s}" for s in seen))


class SpanField:
    """A semi-Markov conditional random field over candidate spans.

    A labelling is a set of spans that do not overlap. Its score adds the weights
    of each span's features and of each pair of kinds that follow one another.
    """

    def __init__(self, weights: dict[str, float] | None = None):
        self.weights = {} if weights is None else weights

    def score(self, seen: tuple[str, ...]) -> float:
        return sum(self.weights.get(s, 0.0) for s in seen)

    def best(self, spans: list[tuple[Span, float]]) -> list[Span]:
        """The labelling with the highest score, from candidate spans and their own scores."""
        places = sorted({p for (start, _, end), _ in spans for p in (start, end)})
        starting: dict[int, list] = {}
        for (start, kind, end), score in spans:
            starting.setdefault(start, []).append((kind, end, score))
        # Per place and last kind so far: the score, and how it was reached.
        reached: dict[int, dict[int, tuple]] = {places[0]: {-1: (0.0, None)}} if places else {}
        for i, place in enumerate(places):
            here = reached.pop(place)
            steps = [(places[i + 1], last, way) for last, way in here.items()] if i + 1 < len(places) else []
            for kind, end, score in starting.get(place, ()):
                for last, (total, before) in here.items():
                    total += score + self.weights.get(f"{last} then {kind}", 0.0)
                    steps.append((end, kind, (total, ((place, kind, end), before))))
            for end, last, way in steps:
                known = reached.setdefault(end, {}).get(last)
                if known is None or way[0] > known[0]:
                    reached[end][last] = way
        chosen, way = [], max(here.values(), key=lambda w: w[0])[1] if places else None
        while way:
            chosen.append(way[0])
            way = way[1]
        return chosen[::-1]

    def expected(self, spans: list[tuple[Span, tuple[str, ...]]]) -> dict[str, float]:
        """How often each feature occurs in a labelling, on average over all by their probability."""
        places = sorted({p for (start, _, end), _ in spans for p in (start, end)})
        at = {p: i for i, p in enumerate(places)}
        kinds = range(-1, len(KINDS))
        none = -math.inf
        ahead = [dict.fromkeys(kinds, none) for _ in places]
        behind = [dict.fromkeys(kinds, none) for _ in places]
        ahead[0][-1], behind[-1] = 0.0, dict.fromkeys(kinds, 0.0)
        arcs = [(at[start], kind, at[end], seen, self.score(seen)) for (start, kind, end), seen in spans]
        pair = {(a, b): self.weights.get(f"{a} then {b}", 0.0) for a in kinds for b in kinds}
        by_start: list[list] = [[] for _ in places]
        for arc in arcs:
            by_start[arc[0]].append(arc)
        for i in range(len(places)):
            for last in kinds:
                if ahead[i][last] == none:
                    continue
                if i + 1 < len(places):
                    ahead[i + 1][last] = _add(ahead[i + 1][last], ahead[i][last])
                for _, kind, end, _, score in by_start[i]:
                    ahead[end][kind] = _add(ahead[end][kind], ahead[i][last] + score + pair[last, kind])
        for i in range(len(places) - 2, -1, -1):
            for last in kinds:
                total = behind[i + 1][last]
                for _, kind, end, _, score in by_start[i]:
                    total = _add(total, behind[end][kind] + score + pair[last, kind])
                behind[i][last] = total
        counts: dict[str, float] = {}
        for start, kind, end, seen, score in arcs:
            for last in kinds:
                if ahead[start][last] > none:
                    share = math.exp(ahead[start][last] + score + pair[last, kind] + behind[end][kind] - behind[0][-1])
                    for s in (*seen, f"{last} then {kind}"):
                        counts[s] = counts.get(s, 0.0) + share
        return counts


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def fit_field(examples: list[tuple[str, list[Span]]], rounds: int = 12, penalty: float = 0.002) -> SpanField:
    """Maximises the likelihood of the examples' spans, with an L2 penalty, by adaptive gradient steps."""
    prepared = []
    for text, truth in examples:
        spans = dict(candidates(text))
        if spans and all(t in spans for t in truth):
            gold = [s for t in truth for s in spans[t]]
            gold += [f"{a} then {b}" for a, b in zip([-1, *(k for _, k, _ in truth)], (k for _, k, _ in truth))]
            prepared.append((list(spans.items()), gold))
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    field, order = SpanField(weights), random.Random(1)
    for _ in range(rounds):
        order.shuffle(prepared)
        for spans, gold in prepared:
            slope = {s: -x for s, x in field.expected(spans).items()}
            for s in gold:
                slope[s] += 1.0
            for s, x in slope.items():
                x -= penalty * weights.get(s, 0.0)
                squares[s] = squares.get(s, 1e-6) + x * x
                weights[s] = weights.get(s, 0.0) + 0.3 * x / math.sqrt(squares[s])
    return field


def _other_forms(written: str, kind: int) -> list[str]:
    """Other ways to write what a pattern found."""
    if kind == EMAIL:
        name, domain = written.split("@")
        return [
            f"{name}{at}{domain.replace('.', dot)}"
            for at, dot in ((" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"))
        ]
    digits = _digits(written)
    if kind == PHONE and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"00{digits[:-10]} {a} {b} {c}"]
    if kind == CARD:
        return [sep.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sep in (".", " - ")]
    return []


def _harmless(written: str, kind: int) -> list[str]:
    """Dates, ranges and decimals with the digits of what a pattern found; places at a web address."""
    if kind == EMAIL:
        name, domain = written.split("@")
        return [f"{name.strip('.')} at {domain}", f"you at www.{domain}"]
    d = _digits(written)[-10:].rjust(10, "1")
    year, month, day = f"{'19' if d[0] < '5' else '20'}{d[1:3]}", f"{1 + int(d[3:5]) % 12:02}", f"{1 + int(d[5:7]) % 28:02}"
    return [
        f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{year}-{month}-{day} {d[7]}", f"{year}-{year[:2]}{d[8:]}",
        f"{d[0]}.{d[1:]}", f"{d[0]}.{d[1:]}{d}", f"{d[:4]}.{d[4:]}", f"{d[0]} {d[1:4]} {d[4:7]}", d[:7],
    ]


def _windows(text: str, reach: int = 60) -> Iterator[tuple[str, list[list[int]]]]:
    """Short pieces of a text around one span each, or around a number that is none."""
    spans = pattern_spans(text)
    places = [(s, e) for s, _, e in spans]
    places += [n.span() for n in _NUMBER.finditer(text) if n.end() - n.start() <= reach and not any(s < n.end() and n.start() < e for s, e in places)]
    for start, end in places:
        low, high = max(0, start - reach), end + reach
        inside = [[s - low, k, e - low] for s, k, e in spans if s < high and e > low]
        if end - start <= 2 * reach and len(inside) <= 1 and (not inside or inside[0][0] >= 0):
            yield text[low:high], inside


def train_field(docs: DataFrame, max_texts: int = MAX_TEXTS, max_examples: int = MAX_EXAMPLES) -> SpanField:
    """Learns from at most ``max_texts`` documents (doc_id, text), chosen by a hash of their id,
    and at most ``max_examples`` places in them. A corpus without any gives a field that adds nothing."""
    ship_package(docs.sparkSession)
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").where("text rlike '[0-9@]'")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for t in batch.column(0) for w in _windows(t.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], pa.list_(pa.list_(pa.int32())))],
                names=["piece", "spans"],
            )

    found = texts.mapInArrow(places, "piece string, spans array<array<int>>").distinct()
    examples = []
    for piece, spans in found.orderBy(F.xxhash64("piece"), "piece").limit(max_examples).collect():
        truth = [tuple(s) for s in spans]
        examples.append((piece, truth))
        for start, kind, end in truth:
            for form in _other_forms(piece[start:end], kind):
                examples.append((piece[:start] + form + piece[end:], [(start, kind, start + len(form))]))
            examples += [(piece[:start] + form + piece[end:], []) for form in _harmless(piece[start:end], kind)]
    return fit_field(examples)


def personal_spans(text: str | None, field: SpanField) -> list[tuple[Span, bool]]:
    """All spans of a text by start and kind, each with whether a pattern found it.

    The field chooses among spans that overlap none of the patterns'.
    """
    if not text:
        return []
    exact = pattern_spans(text)
    starts, reach = [s for s, _, _ in exact], [0, *accumulate((e for _, _, e in exact), max)]
    others = [
        (span, field.score(seen)) for span, seen in candidates(text) if reach[bisect_left(starts, span[2])] <= span[0]
    ]
    return sorted([(s, True) for s in exact] + [(s, False) for s in field.best(others)])


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds the personal data in each text: kind, start and end in code points (end exclusive), and how it was found.

    Null and empty texts hold none. Rows may repeat, and a column already named like ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": exact} for (s, k, e), exact in personal_spans(t.as_py(), shared.value)]
            for t in texts
        ]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn(spans, find(F.col(text)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_field(docs)).select("doc_id", "spans", F.filter("spans", lambda s: s["by_pattern"]).alias("exact"))

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("exact.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("exact"), 256).alias("base_sha256"), written("spans").alias("spans"))
