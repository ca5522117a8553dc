"""Graph search over vectors: recall against brute force, exact scores and order, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentinela.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score double, shard string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24))
    vectors[100:160] = vectors[100]  # copies
    vectors[7] *= 3
    return vectors.astype(np.float32)


def test_recall_order_and_scores(spark, rows):
    table = spark.createDataFrame([(i, v.tolist(), 0.5, "x") for i, v in enumerate(rows)], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=1100).collect()
    exact = rows.astype(float) @ rows.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(exact[r.query_id, r.vec_id], rel=1e-12)
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == list(range(0, 3000, 20))
    recalled = 0
    for q, hits in by_query.items():
        assert [h.rank for h in hits] == list(range(1, 11))
        assert [(-h.score, h.vec_id) for h in hits] == sorted((-h.score, h.vec_id) for h in hits)
        recalled += sum(h.score >= np.sort(exact[q])[-10] - 1e-9 for h in hits)
    assert recalled / len(found) > 0.95
    # the copies of vector 100, smallest ids first, in whatever shard they lie
    copies = [h.vec_id for h in by_query[100] if h.score == by_query[100][-1].score]
    assert copies == sorted(copies)


def test_odd_rows(spark):
    nan = float("nan")
    data = [
        (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]),
        (7, []), (8, [1.0, 0.0, 0.0]), (None, [5.0, 5.0]), (9, [float("inf"), 0.0]), (20, [0.0, 1.0]), (40, None), (1, [2.0, 1.0]),
    ]
    table = spark.createDataFrame([(*d, None, None) for d in data], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=2).orderBy("query_id", "rank")
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2.0), (0, 2, 20, 0.0), (20, 1, 1, 1.0), (20, 2, 0, 0.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_recall_on_vectors_without_any_pattern(spark):
    vectors = np.random.default_rng(8).normal(size=(2400, 48)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20, beam=24).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    least = np.sort(exact, axis=1)[:, -20]
    assert len(found) == 120 * 20
    assert sum(r.score >= least[r.query_id] - 1e-9 for r in found) / len(found) > 0.9
