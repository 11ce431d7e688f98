"""Nearest vectors against scores of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import neighbours


def _frame(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)],
                                 "vec_id long, embedding array<double>")


def _found(df, **options):
    out = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def _nearest(vectors, k):
    out = {}
    for i in range(0, len(vectors), 20):
        scores = vectors @ vectors[i]
        out[i] = [int(j) for j in np.lexsort((np.arange(len(vectors)), -scores)) if j != i][:k]
    return out


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_at_the_default_factor_over_several_shards(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1500)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 16)) * np.exp(spread * rng.normal(size=6000))[:, None]
    want, got = _nearest(vectors, 20), _found(_frame(spark, vectors))
    assert want.keys() == got.keys()
    assert sum(len({*want[q]} & {*got[q]}) for q in want) / (20 * len(want)) >= 0.9


def test_ties_go_to_the_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    vectors = np.random.default_rng(3).integers(-2, 3, size=(2000, 4)).astype(float)
    vectors[(vectors == 0).all(axis=1)] = 1
    assert _found(_frame(spark, vectors), k=7, factor=1.0) == _nearest(vectors, 7)
    twice = _frame(spark, np.concatenate([vectors, vectors]), [*range(2000)] * 2)
    assert _found(twice, k=7, factor=1.0) == _nearest(vectors, 7)


def test_huge_tiny_and_unusable_vectors(spark):
    rows = [(0, [1e200, 1.0]), (1, [1e-200, 0.0]), (2, [1e200, 1e200]), (3, [1.0, 1.0]), (4, [0.0, 0.0]), (5, None),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert _found(df) == {0: [2, 3, 1]}
    assert _found(df.limit(0)) == {}
