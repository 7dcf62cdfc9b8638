import hashlib
import math

import numpy as np
import pytest

from barkit.llm import centroids, whitening

ODD = [None, [], [1.0, 2.0], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def table(spark, vectors):
    """Vectors by position; the last one has no id. A column clashes with the jobs' own."""
    rows = [(i if i < len(vectors) - 1 else None, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(5)


def sample(size=300, seed=1):
    draw = np.random.default_rng(seed)
    rows = draw.normal(size=(300, 16)) * np.linspace(0.1, 1, 16) + draw.normal(size=16)
    rows[20:60] = rows[20]
    rows[60:70] = rows[60:70].round(1)
    return rows[:size].astype(np.float32).tolist()


def plain_clusters(vectors, ids, count, rounds):
    x = {i: [math.floor(1024 * c) for c in v] for i, v in zip(ids, vectors)}
    first = sorted(x, key=lambda i: hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest())[:count]
    middle = [x[i] for i in first]

    def nearest(v):
        far = [sum((a - b) ** 2 for a, b in zip(v, m)) for m in middle]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        members = [[] for _ in middle]
        for v in x.values():
            members[nearest(v)[0]].append(v)
        middle = [[sum(c) // len(c) for c in zip(*m)] if m else old for m, old in zip(members, middle)]
    found = {i: nearest(v) for i, v in x.items()}
    return {
        i: (c, d, sum(e for k, e in found.values() if k == c), sum(e for _, e in found.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
        for i, (c, d) in found.items()
    }


@pytest.mark.parametrize("size", [300, 5, 1])
def test_clusters_equal_plain_k_means(spark, size):
    vectors = sample(size)
    found = centroids.cluster_vectors(table(spark, ODD + vectors), dimensions=16, rounds=4).collect()
    ids = [*range(len(ODD), len(ODD) + size - 1), None]
    assert len(found) == size
    assert {r[0]: tuple(r[1:]) for r in found} == plain_clusters(vectors, ids, 8, 4)


def test_no_vectors_no_clusters(spark):
    assert centroids.cluster_vectors(table(spark, ODD), dimensions=16).collect() == []


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="may not fit into a long"):
        centroids.cluster_vectors(table(spark, [[1e9] * 16, [0.0] * 16]), dimensions=16).collect()


def test_dictionaries_lose_nothing_and_widen_over_copies():
    draw = np.random.default_rng(2)
    few = draw.integers(-50, 50, (7, 12))[draw.integers(0, 7, 500)]
    for x in (few, draw.integers(-1000, 1000, (500, 12)), few[:1]):
        blocks = centroids.blocks_of(x)
        assert (np.column_stack([d[c] for d, c in blocks]) == x).all()
    assert len(centroids.blocks_of(few)) == 1


def test_whitened_vectors_have_unit_covariance_along_the_eigenvectors(spark):
    vectors = sample()
    found = whitening.whiten(table(spark, ODD + vectors)).collect()
    assert len(found) == 4 * len(vectors)
    x = np.floor(256 * np.array(vectors, float)).astype(int)
    distinct = np.unique(x, axis=0)
    values, units = np.linalg.eigh(np.cov(distinct.T, bias=True))
    scores = (x - distinct.mean(axis=0)) @ units[:, ::-1] / np.sqrt(values[::-1])
    total = distinct.sum(axis=0)
    turned = {}
    for r in found:
        row = (len(ODD) + len(vectors) - 1 if r.vec_id is None else r.vec_id) - len(ODD)
        wanted = scores[row, r.component - 1]
        assert abs(r.whitened) == pytest.approx(abs(wanted), abs=1e-9)
        if abs(wanted) > 1e-6:
            turned.setdefault(r.component, set()).add(np.sign(r.whitened) == np.sign(wanted))
        assert r.n == len(distinct) and r.deviation == int(((len(distinct) * x[row] - total) ** 2).sum())
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-10)
        assert r.identity_error < 1e-10
    assert all(len(t) == 1 for t in turned.values())


@pytest.mark.parametrize("vectors, components", [([v for v in ODD if v != [1.0, 2.0]], 0), ([[1.0, 2.0, 3.0]] * 4, 0), ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0]] * 2, 1)])
def test_as_many_components_as_the_data_have(spark, vectors, components):
    found = whitening.whiten(table(spark, vectors)).collect()
    assert len(found) == components * len(vectors)


def test_factor_and_rotations_give_eigenvalues_over_many_magnitudes():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(9, 9)))[0]
    wanted = np.array([1e6, 1e3, 1e3, 5, 1, 1e-2, 0, 0, 0])
    covariance = turn * wanted @ turn.T
    factor = whitening.pivoted_cholesky(covariance)
    assert factor.shape[1] == 6 and np.allclose(factor @ factor.T, covariance, rtol=0, atol=1e-8)
    values, units = whitening.eigen(covariance)
    assert np.allclose(values, wanted[:6], rtol=1e-6) and np.allclose(units.T @ units, np.eye(6), atol=1e-12)


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**9, [5 * 10**9, 0], np.ones(1), np.ones((2, 1)), 1.0)
    assert model.deviations(np.array([[5, 0], [5, 1], [500, 0]])) == [0, 10**18, None]
