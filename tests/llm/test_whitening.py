import math

import numpy as np
import pytest

from tallyframe.llm.whitening import eigenvalues_above, principal_components, whiten, whitened_embeddings


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn * values @ turn.T


@pytest.mark.parametrize("values", [[5, 3, 2, 1, 0.5, 0.1], [4, 4, 4, 4, 4, 1], [1e9, 1, 1e-3, 1e-3, 0, 0], [2, 2 - 1e-9, 1, 1, 1, 1], [3], [1] * 40, list(range(1, 80))])
def test_components_equal_a_full_decomposition(values):
    matrix = symmetric(np.array(values, float))
    exact = np.linalg.eigvalsh(matrix)[::-1]
    for bound in (0.05, 2.5, 3.999):
        assert eigenvalues_above(matrix, bound) == (exact > bound).sum()
    found, vectors = principal_components(matrix, 4)
    some = min(4, sum(v > 1e-10 * max(values) for v in values))
    assert len(found) >= some and np.allclose(found[:some], exact[:some], rtol=1e-9, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


@pytest.mark.parametrize("dimension", [64, 300])
def test_components_of_a_dense_spectrum(dimension):
    # samples without structure, whose eigenvalues lie close together
    sample = np.random.default_rng(dimension).standard_normal((20 * dimension, dimension))
    matrix = sample.T @ sample / len(sample)
    found, vectors = principal_components(matrix, 4)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def direct(vectors, count, scale=256):
    """The same values by a full decomposition in one process."""
    x = np.array([[math.floor(scale * float(c)) for c in v] for v in vectors], float)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
    values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
    deviation = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    return len(fit), deviation, (x - fit.mean(axis=0)) @ turn / np.sqrt(values), values / centred.var(axis=0).sum()


def test_places_equal_a_direct_computation(spark, scratch):
    rng = np.random.default_rng(2)
    base = (rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, 0.1, 0] + 7).tolist()
    good = base + [base[0]] * 30 + [[-0.0] * 6]
    # made up to be unusable: missing, empty, of another length, or with entries that are no numbers
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] + [1.0] * 5, [1.0] * 5 + [-math.inf]]
    rows = [(i, v, "x") for i, v in enumerate(good + bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch).collect()
    n, deviation, places, explained = direct(np.float32(good), 4)
    assert len(got) == 4 * len(good)
    signs = [np.sign(sum(r.whitened * places[r.vec_id, k] for r in got if r.component == k + 1)) for k in range(4)]
    for r in got:
        k = r.component - 1
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert abs(r.whitened * signs[k] - places[r.vec_id, k]) < 1e-8 and abs(r.explained - explained[k]) < 1e-9


def test_tables_without_variance_or_rows(spark):
    shape = "vec_id string, v array<double>"
    assert whiten(spark.createDataFrame([], shape), "v", 4).collect() == []
    same = whiten(spark.createDataFrame([(None, [1.0, 2.0]), ("a", [1.0, 2.0])], shape), "v", 4).collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 2
    large = whiten(spark.createDataFrame([("a", [1e15]), ("b", [-1e15]), ("c", [0.0])], shape), "v", 4).collect()
    assert [r.deviation for r in sorted(large, key=lambda r: r.vec_id)] == [None, None, 0]
