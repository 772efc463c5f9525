import math
import random

from tunedeck.llm.vector_search import integer_vectors, top_k


def _plain(rows, k):
    ok = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in ok.items():
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok.items() if i != q and len(a) == len(b))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    hot = [rng.gauss(0, 0.1) for _ in range(8)]
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(8)] if i % 3 else hot, 0, 0) for i in range(900)]
    rows += [(900, None, 0, 0), (905, [1.0, None], 0, 0), (910, [math.nan] * 8, 0, 0), (915, [math.inf] * 8, 0, 0), (920, [], 0, 0), (925, [0.5], 0, 0), (926, [500.0], 0, 0), (927, [-0.25], 0, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int, rank int").repartition(4)
    vectors = integer_vectors(frame)
    for k in (1, 10):
        got = [tuple(r) for r in top_k(vectors, vectors.where("vec_id % 5 = 0"), k).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(rows, k)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_query_copies_do_not_pass_through_the_driver(spark):
    vectors = spark.range(200).selectExpr("id as vec_id", "array(id, -70000 * id, id * 1048576) as vector")
    found = top_k(vectors, vectors.where("vec_id % 5 = 0"), 3)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {i: (i, -70000 * i, i << 20) for i in range(200)}
    for r in found.collect():
        assert r.score == sum(a * b for a, b in zip(rows[r.query_id], rows[r.vec_id]))
