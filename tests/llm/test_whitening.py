"""Whitened vectors against the eigenvectors of the covariance matrix itself."""

from __future__ import annotations

import numpy as np
import pytest

from tributary.llm.whitening import exact_deviation, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def plain_whitening(vectors: dict, components: int) -> dict:
    """By id and component: n, deviation, whitened value (either sign) and explained part."""
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    fitted = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - fitted.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return {(i, k + 1): (n, int(((n * v - sums) ** 2).sum()), (v - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k]),
                         values[-1 - k] / values.sum()) for i, v in x.items() for k in range(components)}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    spread = np.array([3, 2, 1.5, 1.2, 1, .5, .1, .1])
    return {i: (rng.standard_normal(8) * spread + 5).tolist() for i in range(600)}


def test_equals_the_covariance_matrix(spark, vectors):
    rows = [(i, v, "x") for i, v in vectors.items()] + [(600 + i, vectors[i % 3], "x") for i in range(300)]  # many copies of three
    odd = [(None, vectors[0], "x"), (2000, None, None), (2001, [1.0] * 7 + [None], "x"), (2002, [float("nan")] * 8, "x"),
           (2003, [float("-inf")] * 8, "x"), (2004, [], "x"), (2005, [1.0], "x")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), 4).collect()
    expected = plain_whitening({i: v for i, v, _ in rows}, 4)
    assert len(found) == 4 * 901 and {r.vec_id for r in found} == {i for i, _ in expected} | {None}
    signs = {k: np.sign(next(r.whitened for r in found if (r.vec_id, r.component) == (0, k)) * expected[0, k][2]) for k in range(1, 5)}
    for r in found:
        n, deviation, value, explained = expected[r.vec_id or 0, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * signs[r.component] == pytest.approx(value, abs=1e-9)
        assert r.explained == pytest.approx(explained, rel=1e-9) and r.identity_error < 1e-9


def test_equal_deviations_are_all_found(spark):
    corners = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    found = whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(corners)], SCHEMA), 5).collect()
    assert len(found) == 24 and {round(r.explained, 9) for r in found} == {round(1 / 3, 9)}
    assert all(r.identity_error < 1e-12 for r in found)


def test_nothing_to_tell_apart(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whiten(rows, 4).count() == 0 and whiten(rows.where("false"), 4).count() == 0
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 3.0], "")], SCHEMA), 4)
    assert {(r.component, abs(round(r.whitened, 9)), r.explained) for r in flat.collect()} == {(1, 1.0, 1.0)}


def test_deviations_beyond_long_are_null():
    x = np.array([[1, 2], [10 ** 9, 0]])
    assert exact_deviation(x, 3, (4, 5)) == [2, (3 * 10 ** 9 - 4) ** 2 + 25]
    assert exact_deviation(x, 10 ** 6, (4, 5)) == [(10 ** 6 - 4) ** 2 + (2 * 10 ** 6 - 5) ** 2, None]
