"""Whitening against a direct eigendecomposition, on small tables with odd rows."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loam.llm import whitening

SIZE = 12


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-3, 3)] * 4), min_size=1, max_size=25), st.integers(0, 25))
def test_spectra_of_repeated_and_dependent_vectors(rows, cut):
    vectors = np.array(rows, float) + 1e5
    first, second = whitening.Spectrum(np.zeros(4)), whitening.Spectrum(np.zeros(4))
    for i, vector in enumerate(vectors):
        (first if i < cut else second).observe(vector)
    first.combine(second)
    centred = vectors - vectors.mean(axis=0)
    scatter = centred.T @ centred
    assert first.count == len(rows)
    if first.vectors is not None:
        assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, atol=1e-6)
        assert np.allclose(first.vectors.T @ first.vectors, np.eye(len(first.values)), atol=1e-12)
    else:
        assert np.allclose(scatter, 0)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((700, SIZE)) @ np.diag(np.linspace(0.05, 1, SIZE)) / 8
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), 2), (None, vectors[1].tolist(), 3)]
    odd = [(900, None, 0), (901, [], 0), (902, [float("nan")] * SIZE, 0), (903, [None, *[0.5] * (SIZE - 1)], 0), (904, [0.5, 0.5], 0),
           (905, [float("inf")] * SIZE, 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, n int").repartition(40)
    found = whitening.whiten(table, components=5).collect()
    steps = np.floor(1024 * np.array([r[1] for r in rows])).astype("i8") + 100_000
    n, sums = len(rows), steps.sum(axis=0)
    centred = steps - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 5 * n and {r.n for r in found} == {n} and {r.vec_id for r in found} == {r[0] for r in rows}
    got = {(r.vec_id, r.component): r for r in found}
    for k in range(5):
        value, axis = values[-1 - k], basis[:, -1 - k]
        want = centred[:700] @ axis / np.sqrt(value)
        have = np.array([got[i, k + 1].whitened for i in range(700)])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-9
        assert got[3, k + 1].explained == pytest.approx(value / values.sum(), rel=1e-12)
        assert got[3, k + 1].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[3], sums, strict=True))
    assert got[3, 1].identity_error < 1e-10


def test_large_entries_stay_exact(spark):
    rows = [(1, [3e5, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 2.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    first = [int(3e5 * 1024), -whitening.LARGEST, 0]
    second = [0, 1024, 2048]
    for row in found:
        want = sum((3 * Fraction(c[row.vec_id - 1]) - sum(c)) ** 2 for c in (first, second))
        assert row.deviation == want


def test_tables_without_variance_have_no_components(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(one).count() == whitening.whiten(one.limit(0)).count() == 0
