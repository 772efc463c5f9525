import math
import random

import numpy as np
import pytest

from tunedeck.llm.whitening import fit_whitening, whitened_embeddings, whitened_rows, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, vector int"


def _check(rows, fitted, kept):
    """Compares with an eigendecomposition of the plain covariance."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in kept.values()], float)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    held = len(fitted.variances)
    assert np.allclose(fitted.variances, values[:held], rtol=1e-9)
    assert np.allclose(fitted.explained, values[:held] / values.sum(), rtol=1e-9)
    assert fitted.error < 1e-9
    plain = centred @ vectors[:, :held] / np.sqrt(values[:held])
    got = np.array([rows[i].whitened for i in kept])
    signs = np.sign((plain * got).sum(axis=0))
    assert np.allclose(got * signs, plain, atol=1e-7)
    n, sums = len(x), [sum(int(v) for v in c) for c in x.T]
    for i, v in zip(kept, x):
        assert rows[i].deviation == sum((n * int(a) - s) ** 2 for a, s in zip(v, sums))


def test_equals_an_eigendecomposition(spark):
    rng = random.Random(5)
    mix = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(6)]
    made = {i: [sum(m * rng.gauss(0, 10.0 ** -k) for k, m in enumerate(row)) * 50 for row in mix] for i in range(700)}
    odd = [(900, None, 0), (901, [None] * 6, 0), (902, [math.nan] * 6, 0), (903, [1.0, math.inf] * 3, 0), (904, [1.0], 0), (905, [], 0)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in made.items()] + odd, SCHEMA).repartition(5)
    vectors = whole_vectors(frame)
    for most in (2, 32):
        fitted = fit_whitening(vectors, most)
        assert fitted.rows == 700 and len(fitted.variances) == min(most, 6)
        _check({r.vec_id: r for r in whitened_rows(vectors, fitted).collect()}, fitted, made)


def test_dependent_and_constant_dimensions_are_no_components(spark):
    rng = random.Random(6)
    made = {}
    for i in range(300):
        a, b = rng.gauss(0, 9), rng.gauss(0, 1)
        made[i] = [a, b, a, 7.0]
    vectors = whole_vectors(spark.createDataFrame([(i, v, 0) for i, v in made.items()], SCHEMA))
    fitted = fit_whitening(vectors, 32)
    assert len(fitted.variances) == 2
    _check({r.vec_id: r for r in whitened_rows(vectors, fitted).collect()}, fitted, made)


@pytest.mark.parametrize("rows", [[], [(1, [], 0)], [(1, [0.5, 2.0], 0)], [(None, [0.5], 0), (None, [0.5], 0)]])
def test_nothing_that_varies_gives_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_whole_table(spark, small):
    got = whitened_embeddings(spark, small).toPandas()
    table = spark.read.parquet(f"{small}/embeddings.parquet").count()
    assert len(got) == 32 * table == 32 * got["n"].iloc[0]
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(wide.T, bias=True) - np.eye(32)).max() < 1e-6
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-6
