"""Hard negatives and whitening, compared with plain numpy over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives
from mercato.llm.hard_negatives import mine_hard_negatives
from mercato.llm.whitening import largest_eigenpairs, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, bundle int, n int"
ODD = [
    (None, [1.0] * 6, 1), (900, None, 1), (901, [], 1), (902, [1.0] * 6, None), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
    (904, [float("nan")] * 6, 1), (905, [float("inf")] * 6, 1), (906, [1.0] * 5, 1), (907, [1e300] * 6, 1),
]  # fmt: off


def _vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", 0, 0) for row in rows], SCHEMA)


def _brute_force(ids, vectors, labels, anchors):
    found = set()
    for i in np.flatnonzero(anchors):
        scores = (vectors @ vectors[i]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found |= {(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUNDLE_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    random = np.random.default_rng(3)
    centres = random.standard_normal((4, 6))
    vectors = np.round(centres[random.integers(0, 4, 600)] + spread * random.standard_normal((600, 6)), 1)
    vectors[:40] = vectors[0]
    vectors[40:43] = 0
    labels = random.integers(0, 3, 600)
    ids = random.permutation(600)
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(ids, vectors, labels, strict=True)]
    found = mine_hard_negatives(_vectors(spark, rows + rows[:3] + ODD), F.col("vec_id") % 10 == 0).collect()
    assert len(set(found)) == len(found)
    assert set(map(tuple, found)) == _brute_force(ids, np.floor(vectors * 256), labels, ids % 10 == 0)


def test_no_anchors_and_no_rows(spark):
    for rows in ([], ODD, [(1, [1.0], 1)], [(10, [1.0], 1)]):
        assert mine_hard_negatives(_vectors(spark, rows), F.col("vec_id") % 10 == 0).collect() == []


def test_whitening_equals_a_dense_decomposition(spark):
    random = np.random.default_rng(5)
    vectors = np.floor(random.standard_normal((300, 24)) * np.linspace(40, 9, 24)).astype(int) + 1_000_000
    vectors[:50] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, []), (502, [None] * 24), (503, [1] * 23), (None, vectors[7].tolist()), (3, vectors[7].tolist())]
    found = whiten_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>"), components=5).toPandas()
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    assert len(found) == 5 * (300 + 2) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-12
    for component, rows in found[found["vec_id"].isin(range(4, 300))].groupby("component"):
        rows = rows.sort_values("vec_id")
        expected = (vectors[4:] - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        got = rows["whitened"].to_numpy()
        np.testing.assert_allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        np.testing.assert_allclose(rows["explained"], values[-component] / values.sum(), rtol=1e-12)
        assert list(map(int, rows["deviation"])) == [sum(int(d) ** 2 for d in n * v - sums) for v in vectors[4:]]


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [i, 2 * i, 7]) for i in range(9)]
    found = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<long>"))
    assert {r.component for r in found.collect()} == {1}
    for few in ([], rows[:1]):
        assert whiten_vectors(spark.createDataFrame(few, "vec_id long, embedding array<long>")).collect() == []


def test_eigenpairs_of_a_larger_matrix():
    random = np.random.default_rng(2)
    basis = np.linalg.qr(random.standard_normal((200, 200)))[0]
    expected = np.sort(random.uniform(1, 2, 200))[::-1]
    matrix = basis * expected @ basis.T
    values, vectors = largest_eigenpairs(lambda columns: matrix @ columns, 200, 8)
    np.testing.assert_allclose(values, expected[:8], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
