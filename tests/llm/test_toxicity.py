import random

from tunedeck.llm.toxicity import score_toxicity, train_toxicity

# Made-up words stand for abuse; clean texts never hold them.
RUDE = ["zorgle", "blivvet", "quonk"]


def _texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinrstlod", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randrange(5, 200)), int(i % 5 == 0)
        if toxic:
            for _ in range(2):
                text.insert(rng.randrange(len(text)), rng.choice(RUDE) + rng.choice(["", "s", "ing"]))
        rows.append((i, " ".join(text).capitalize(), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = _texts(900, 1)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 1), (1, None), (2, 7)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows[600:]]
    assert sum(right) / len(right) > 0.98

    odd = spark.createDataFrame([(None,), ("",), ("tiny",), ("clean " * 50_000,), ("ZORGLE and quonks! " * 3,)], "text string")
    null, empty, tiny, long, rude = (r.score for r in score_toxicity(odd, model).collect())
    assert null == empty and max(null, tiny, long) < 0.5 < rude
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_long_clean_texts_stay_clean(spark):
    """A varied vocabulary meets parts of many rude words, but never a whole one."""
    from pydoc_data.topics import topics

    rude = ["trashling", "loserish", "idiomic", "pathetical", "clownery"]  # stand for abuse, and share parts with plain English
    rng = random.Random(3)
    rows = []
    for i, text, toxic in _texts(900, 2):
        words = [w for w in text.lower().split() if not any(r in w for r in RUDE)]
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words) + 1), rng.choice(rude))
        rows.append((i, " ".join(words), toxic))
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    assert sum((r.score >= 0.7) == bool(rows[r.doc_id][2]) for r in score_toxicity(docs, model).collect()) > 880
    clean = {k: t for k, t in topics.items() if not any(f" {r}" in t.lower() for r in rude)}
    clean["all"] = " ".join(clean.values())
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9))) for _ in range(20_000))
    scored = score_toxicity(spark.createDataFrame([*clean.items(), ("noise", noise)], "name string, text string"), model).collect()
    assert [r.name for r in scored if r.score >= 0.7] == []


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    for rows, low, high in ([], 0, 0.01), ([(1, 0)], 0, 0.01), ([(1, 1), (2, 1)], 0.99, 1):
        model = train_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert all(low <= r.score <= high for r in score_toxicity(docs, model).collect())
