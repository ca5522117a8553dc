"""Whitening against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from sentinela.llm.queries import whitened_embeddings
from sentinela.llm.whitening import fit_whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def plain_components(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grid = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(grid, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return distinct, variances[::-1], directions[:, ::-1]


def made_up(rows: int, seed: int = 1) -> list[list[float]]:
    random = np.random.default_rng(seed)
    return (random.normal(size=(rows, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1]) @ random.normal(size=(6, 6)) + 1).tolist()


def test_whitened_embeddings_equal_a_plain_decomposition(spark, scratch):
    vectors = made_up(400)
    rows = [(i, v, "a") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7], "a") for i in range(200)]
    odd = [None, [], [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(2000 + i, v, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    distinct, variances, directions = plain_components(vectors)
    n, sums = len(distinct), distinct.sum(axis=0)
    got = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, scratch).collect()}
    assert set(got) == {(r[0], c) for r in rows[:600] for c in range(1, 5)}
    for c in range(4):
        sign = None
        for vec_id, vector, _ in rows[:600]:
            r = got[vec_id, c + 1]
            x = np.floor(256 * np.array(vector, dtype=np.float32).astype(float)).astype(np.int64)
            expected = (x - sums / n) @ directions[:, c] / np.sqrt(variances[c])
            sign = sign or np.sign(expected * r.whitened)
            assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
            assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
            assert r.explained == pytest.approx(variances[c] / variances.sum())
            assert r.identity_error < 1e-9


def test_dependent_and_constant_dimensions(spark):
    vectors = [[a, 2 * a, b, 5.0, a - b] for a, b, *_ in (np.round(np.array(made_up(60)) * 4) / 4).tolist()]
    model = fit_whitening(spark.createDataFrame([(0, v, "") for v in vectors], SCHEMA), components=5)
    _, variances, _ = plain_components(vectors)
    assert len(model.variances) == 2 and model.identity_error < 1e-9
    assert model.variances == pytest.approx(variances[:2])


def test_very_uneven_variances_stay_exact(spark):
    random = np.random.default_rng(3)
    vectors = (random.integers(-4, 5, (300, 3)) * np.array([2.0**30, 1.0, 2.0**-8])).tolist()
    schema = "vec_id long, embedding array<double>"
    model = fit_whitening(spark.createDataFrame([(0, v) for v in vectors], schema), components=3)
    distinct = np.unique(np.floor(256 * np.array(vectors)).astype(np.int64), axis=0)
    scale = np.array([2.0**38, 256.0, 1.0])
    expected = np.cov((distinct / scale).T, bias=True)
    # in the directions of the axes the variances are known to full precision
    assert np.sqrt(model.variances[0]) == pytest.approx(np.sqrt(expected[0, 0]) * scale[0], rel=1e-9)
    assert model.identity_error < 1e-4 and len(model.variances) == 3


def test_empty_single_and_unequal_vectors(spark):
    def fit(*vectors):
        return fit_whitening(spark.createDataFrame([(0, v, "") for v in vectors], SCHEMA))

    assert fit(None).n == 0
    assert fit([1.0, 2.0]).n == 1 and len(fit([1.0, 2.0]).variances) == 0
    with pytest.raises(ValueError, match="differ in length"):
        fit([1.0], [1.0, 2.0])


def test_queries_on_empty_tables_give_no_rows(spark, scratch):
    spark.createDataFrame([(1, None, None)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch).count() == 0
