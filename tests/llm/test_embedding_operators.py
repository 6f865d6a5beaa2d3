"""Whitening and near-duplicates of embeddings, against dense linear algebra on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import queries
from tidemark.llm.sorted_projections import near_vectors
from tidemark.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _table(spark, vectors, more=()):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(more), SCHEMA)


def _steps(vectors):
    return np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(int)


def test_factorisation_gives_eigenvectors_of_badly_scaled_matrices():
    random = np.random.default_rng(1)
    for rank in (1, 4, 7):
        rows = random.normal(size=(50, rank)) @ random.normal(size=(rank, 7)) * 10.0 ** np.arange(7)
        matrix = rows.T @ rows
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (7, rank)
        columns = orthogonal_columns(factor)
        norms = np.linalg.norm(columns, axis=0)
        assert np.allclose(np.sort(norms**2)[-1], np.linalg.eigvalsh(matrix)[-1], rtol=1e-12)
        units = columns / norms
        assert np.abs(units.T @ units - np.eye(rank)).max() < 1e-13


def test_whitening_equals_dense_eigendecomposition(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) + 3
    copies = [vectors[0]] * 200
    odd = [None, [1.0, None, 0, 0, 0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [], [1.0, 2.0]]
    df = _table(spark, [*vectors, *copies, *odd], [(None, [0.5] * 5, 0)])
    model = fit_whitening(df, components=3)
    distinct = np.unique(np.concatenate([_steps(vectors), [[32] * 5]]), axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, parts = np.linalg.eigh(covariance)
    assert model.count == len(distinct) and list(model.sums) == list(distinct.sum(axis=0))
    assert np.allclose(model.variances, values[::-1][:3], rtol=1e-12)
    assert np.allclose(np.abs((model.components * parts[:, ::-1][:, :3]).sum(axis=0)), 1)
    assert np.isclose(model.total_variance, np.trace(covariance))
    assert model.identity_error < 1e-10
    found = {r["id"]: r for r in whiten(df, model).collect()}
    assert set(found) == {*range(500), None}
    steps = _steps(vectors)
    for i in (0, 7, 299):
        apart = len(distinct) * steps[i] - distinct.sum(axis=0)
        assert found[i]["deviation"] == int((apart**2).sum())
        expected = (steps[i] - distinct.mean(axis=0)) @ model.components / np.sqrt(model.variances)
        assert np.allclose(found[i]["whitened"], expected)
    assert found[0]["whitened"] == found[300]["whitened"]


def test_whitening_without_variation(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        df = _table(spark, vectors)
        model = fit_whitening(df)
        assert model is None and whiten(df, model).count() == 0
    flat = fit_whitening(_table(spark, [[0, 0, 1], [1, 1, 1], [2, 2, 1]]))
    assert len(flat.variances) == 1 and np.isclose(flat.explained[0], 1)


def _brute_force(vectors, limit=0.9):
    units = np.array([np.asarray(v, float) / np.linalg.norm(v) for v in vectors])
    linked = units @ units.T >= limit
    np.fill_diagonal(linked, False)
    component = np.arange(len(units))
    while True:
        least = np.array([min([component[i], *component[linked[i]]]) for i in range(len(units))])
        if (least == component).all():
            return linked.sum(axis=1), component
        component = least


def _groups(random, sizes, noise, length=24):
    out = []
    for size in sizes:
        centre = random.normal(size=length)
        out += [centre * scale + random.normal(size=length) * noise * scale for scale in random.uniform(0.1, 9, size)]
    return np.array(out, np.float32)


@pytest.mark.parametrize("block", [4096, 30])
@pytest.mark.parametrize("noise", [0.1, 0.28])
def test_near_vectors_equal_brute_force(spark, block, noise):
    """Tight groups, and loose ones whose members are partly linked; groups larger than a block too."""
    vectors = _groups(np.random.default_rng(3), [90, 40, 7, 2, 2, *[1] * 60], noise)
    found = {r["id"]: r for r in near_vectors(_table(spark, vectors), block=block, passes=16).collect()}
    links, component = _brute_force(vectors)
    assert links.max() > 30
    assert [found[i]["n_links"] for i in range(len(vectors))] == list(links)
    assert [found[i]["component_id"] for i in range(len(vectors))] == list(component)
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in found.values())


def test_near_vectors_with_odd_rows(spark):
    """Unusable vectors link with nothing; copies do, whatever their size; other columns may share names."""
    vectors = [[1, 2, 3], [2, 4, 6], None, [], [0, 0, 0], [1, None, 3], [float("nan")] * 3, [1, 2], [-1, -2, -3], [1e30, 2e30, 3e30]]
    df = _table(spark, vectors, [(None, [1.0, 2.0, 3.0], 0), (0, [1.0, 2.0, 3.0], 0)]).withColumnRenamed("label", "component")
    found = sorted(((r["id"], r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(df).collect()), key=lambda r: (r[0] is None, r[0]))
    same = {0: 2, 1: 2, 9: 2}
    assert found == [(0, 2, 0, True)] + [(i, same.get(i, 0), 0 if i in same else i, i not in same or i == 0) for i in range(10)] + [(None, 0, None, True)]
    assert near_vectors(_table(spark, [])).count() == 0


def test_queries_return_every_row(spark, data_root):
    root = f"{data_root}/sf0.001"
    assert queries.whitened_embeddings(spark, root).count() == 500 * 16
    assert queries.near_embeddings(spark, root).where("n_links = 0 and kept").count() == 500
