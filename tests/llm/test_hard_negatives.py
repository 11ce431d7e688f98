"""Hard negatives against scores of all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as mining
from tidemark.llm.cover_tree import CoverTree


def _points(kind: str, rng) -> np.ndarray:
    if kind == "clustered":
        return rng.normal(size=(20, 24))[rng.integers(0, 20, 900)] * 200 + rng.normal(size=(900, 24)) * 9
    if kind == "uneven norms":
        return rng.normal(size=(900, 16)) * np.exp(2 * rng.normal(size=900))[:, None] * 50
    if kind == "ties":
        return rng.integers(-2, 3, size=(900, 4)).astype(float)
    return rng.normal(size=(900, 8)) * 1e12


@pytest.mark.parametrize("kind", ["clustered", "uneven norms", "ties", "beyond exact doubles"])
def test_tree_equals_scoring_every_point(kind):
    rng = np.random.default_rng(4)
    points = np.floor(_points(kind, rng))
    ids, labels = rng.permutation(900) * 3, rng.integers(0, 4, 900)
    tree = CoverTree(points, ids, labels)
    whole = np.frompyfunc(int, 1, 1)(points)
    for row in range(25):
        scores = [int(s) for s in whole @ whole[row]]
        middle = sorted(scores)[700]
        for low, high in ((-math.inf, math.inf), (middle // 2, middle)):
            want = sorted((-s, int(i)) for s, i, label in zip(scores, ids, labels) if label == 2 and low <= s <= high)
            found = tree.search(points[row], 7, lambda _, labels: labels == 2, low, high)
            assert found == [(-s, i) for s, i in want[:7]]


def test_tree_answers_many_queries_at_once():
    rng = np.random.default_rng(6)
    points = np.floor(_points("ties", rng))
    tree = CoverTree(points, np.arange(900), rng.integers(0, 4, 900))
    low, high = rng.integers(-9, 3, 900), rng.integers(3, 9, 900)
    query, scores, ids = tree.search_all(points, 5, lambda asks, ids, labels: ids != asks, low, high)
    all_scores = points @ points.T
    want = [(q, s, i) for q in range(900) for s, i in sorted(
        ((s, i) for i, s in enumerate(all_scores[q]) if i != q and low[q] <= s <= high[q]), key=lambda hit: (-hit[0], hit[1]))[:5]]
    assert list(zip(query, scores, ids)) == want


def test_questions_are_repeated_outside_of_python(spark, monkeypatch):
    """One question may go to every part of the index; Python workers must not hold all of its copies."""
    monkeypatch.setattr(mining, "PART_ROWS", 10)
    rows = spark.range(200).selectExpr("id", "id % 3 AS label_no", "array(double(id % 7), double(id % 5)) AS vector")
    index = mining._Index(rows, 2, 200)
    asks = rows.selectExpr("id AS anchor_id", "label_no", "vector", "double('-inf') AS low", "double('inf') AS high",
                           "array(0L) AS scores")
    asked = index.asked(asks, None)
    assert asked.count() == 200 * index.parts.sum() >= 200 * 20
    plan = asked._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate explode(parts") < plan.index("MapInPandas")


def _mined(rows, positives=5, negatives=5):
    """Made-up rows to hard negatives, by scoring all pairs."""
    usable = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
              if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, own, query in {r[0]: r for r in usable if r[0] % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, label, v in usable if i != anchor)
        best = [(-s, i) for s, i, label in scored if label == own][:positives]
        for score, positive in best:
            hits = [(-s, i) for s, i, label in scored if label != own and 80 * score <= -100 * s <= 100 * score]
            out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(hits[:negatives], 1)]
    return sorted(out)


def test_all_anchors_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(mining, "PART_ROWS", 40)
    monkeypatch.setattr(mining, "ASKED_PER_TASK", 7)
    rng = random.Random(8)
    rows = [(i, [rng.choice([-1.0, 0.25, 0.5, 1.0]) for _ in range(rng.choice([5, 6]))], rng.randrange(3))
            for i in range(300)]
    rows += [(i, rows[10][1], i % 2) for i in range(300, 450)]               # a third of all rows alike
    rows += [(451, None, 1), (452, [1.0, None], 1), (453, [float("nan")], 1), (460, [1.0] * 5, None),
             (None, [1.0] * 5, 1), (470, [], 1), (480, [0.0] * 6, 2)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows],
                                    "vec_id long, embedding array<double>, label int, pivot int")
    got = sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    assert got == _mined(rows) and len(got) > 500


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(empty, F.lit(True)).count() == 0
