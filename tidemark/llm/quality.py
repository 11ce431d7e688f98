"""Grade documents by ordinal regression on hashed text.

Ratings are grades 0, 1, ..., K. One weight per text feature is shared by all
grades, and K ordered thresholds cut the score: the chance of grade ``k`` or
better is ``sigmoid(score - threshold[k])``. That gives an expected grade, and
the tail probability by which documents are selected.

Features are the distinct words of a text and the beginnings of its words
(for inflected forms), hashed to 2^20 places, and its make-up in coarse steps:
capitals, each punctuation mark, repeated words. The model is fitted on a
bounded sample of the rated documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored
from tidemark.llm.words import alphanumeric_words, word_hashes
from tidemark.session import ship_package

WORD_PLACES = 1 << 20
STEM_BYTES = 4
STEPS = 16
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
PLACES = WORD_PLACES + STEPS * (len(_MARKS) + 2)


def text_features(text: bytes | None) -> np.ndarray:
    """Sorted distinct feature numbers of a UTF-8 text; none for an empty one."""
    if not text or not (words := alphanumeric_words(text)):
        return np.empty(0, dtype=np.int64)
    hashes = word_hashes(words)
    stems = word_hashes([b"^" + w for w in {w[:STEM_BYTES] for w in words if len(w) > STEM_BYTES}])
    bytes_of = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    capitals, small = bytes_of[65:91].sum(), bytes_of[97:123].sum()
    shares = np.concatenate([bytes_of[_MARKS] / len(words), [capitals / max(1, capitals + small)],
                             [np.mean(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0.0]])
    steps = np.minimum(np.ceil(shares * 8 - 0.25), STEPS - 1).astype(np.int64)
    some = np.flatnonzero(steps > 0)
    return np.concatenate([np.unique((np.concatenate([hashes, stems])
                                       & np.uint64(WORD_PLACES - 1)).astype(np.int64)),
                           WORD_PLACES + some * STEPS + steps[some]])


@dataclass(frozen=True)
class GradeModel:
    """Weights of the features that count, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 up, or better: one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def fit_grades(rows: list[tuple[int, np.ndarray]], features: np.ndarray, grades: int,
               steps: int = 400, shrink: float = 1e-4) -> GradeModel:
    """Maximum likelihood of the cumulative-link model, by Adam on all rows.

    ``rows`` are grades with positions in ``features``. Thresholds start at
    the smoothed grade shares and stay ordered.
    """
    y = np.array([g for g, _ in rows], dtype=np.int64)
    share = np.array([(np.sum(y >= k) + 1) / (len(y) + 1.01) for k in range(1, grades)])
    start = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(start), 1e-3))
    params = np.concatenate([np.zeros(len(features)), start[:1], gaps])
    owner = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    column = np.concatenate([np.empty(0, np.int64), *(f for _, f in rows)]).astype(np.int64)
    first, second = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    unpack = lambda p: np.cumsum(np.concatenate([p[len(features):][:1], np.exp(p[len(features) + 1:])]))
    for step in range(1, steps + 1 if len(rows) else 1):
        cuts = np.concatenate([[-np.inf], unpack(params), [np.inf]])
        score = np.bincount(owner, params[column], minlength=len(rows))
        low, high = sigmoid(cuts[y] - score), sigmoid(cuts[y + 1] - score)
        chance = np.maximum(high - low, 1e-12)
        by_cut = (np.bincount(y + 1, high * (1 - high) / chance, minlength=grades + 1)
                  - np.bincount(y, low * (1 - low) / chance, minlength=grades + 1))[1:grades]
        later = np.cumsum(by_cut[::-1])[::-1]  # a gap moves every threshold above it
        slope = -np.concatenate([np.bincount(column, (low + high - 1)[owner], minlength=len(features)),
                                 later[:1], later[1:] * np.exp(params[len(features) + 1:])]) / len(rows)
        slope[:len(features)] += shrink * params[:len(features)]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return GradeModel(features, params[:len(features)], unpack(params))


def _featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"grade": batch["grade"], "features": [text_features(t) for t in batch["text"]]})


def train_grades(rated: DataFrame, text_col: str, grade_col: str, grades: int,
                 most_rows: int = 20_000, most_features: int = 4096) -> GradeModel:
    """Fit on at most about ``most_rows`` distinct rated texts, drawn by their hash.

    Of texts rated more than once the lowest grade counts. Features are kept
    if they stand in at least 5 texts whose grades are lower than the average
    and unlike the whole (chi-square over 30), the ``most_features`` strongest
    at most. So texts are graded on what they hold, and a short one isn't
    marked down for what it lacks.
    """
    ship_package(rated.sparkSession)
    texts = (rated.where(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull())
             .select(F.xxhash64(text_col).alias("version"), F.col(text_col).cast("binary").alias("text"),
                     F.col(grade_col).cast("int").alias("grade")))
    per_million = int(1e6 * min(1.0, most_rows / max(1, texts.count())))
    drawn = (texts.where(F.pmod("version", F.lit(1_000_000)) < per_million)
             .groupBy("version").agg(F.min("grade").alias("grade"), F.first("text").alias("text")))
    sample = stored(drawn.mapInPandas(_featurise, "grade int, features array<long>"), "rated-sample")
    share = dict(sample.groupBy("grade").count().collect())
    rows = sum(share.values())
    mean = sum(g * n for g, n in share.items()) / max(1, rows)
    uneven = sum((F.pow(F.count_if(F.col("grade") == g) - F.count("*") * (n / rows), 2)
                  / (F.count("*") * (n / rows)) for g, n in share.items()), F.lit(0.0))
    features = np.sort(np.array([r["f"] for r in sample.select("grade", F.explode("features").alias("f"))
                                 .groupBy("f").agg(F.count("*").alias("n"), F.avg("grade").alias("mean"),
                                                   uneven.alias("uneven"))
                                 .where((F.col("n") >= 5) & (F.col("uneven") > 30) & (F.col("mean") < mean))
                                 .orderBy(F.desc("uneven"), "f").limit(most_features).collect()],
                                dtype=np.int64))
    known = F.array(*map(F.lit, features.tolist())) if len(features) else F.expr("cast(array() as array<bigint>)")
    rows = [(r["grade"], np.searchsorted(features, r["f"])) for r in
            sample.select("grade", F.array_intersect("features", known).alias("f")).toLocalIterator()]
    return fit_grades(rows, features, grades)


def grade_chances(model: GradeModel, text_col: str = "text") -> Column:
    """The chances of grade 1 or better, 2 or better and so on, as an array column.

    A text without words, or a null one, has score 0: nothing speaks against it.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(PLACES, dtype=np.float64)
        table[model.features] = model.weights
        for texts in batches:
            yield pd.Series(list(model.tails(np.array([table[text_features(t)].sum() for t in texts]))))

    # Spark tells this kind of function by its type hints, which have to be objects here.
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "array<double>")(F.col(text_col).cast("binary"))


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a grade: 0 toxic, 1 poor text, 2 good and clean; none where that can't be told."""
    rating = (F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
              .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    return docs.select("doc_id", "text").join(labels.select("doc_id", rating.alias("grade")), "doc_id")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's expected grade, its chance of the top grade, and whether it is kept."""
    docs = load(spark, tables_dir, "documents")
    model = train_grades(rated_documents(docs, load(spark, tables_dir, "labels")), "text", "grade", 3)
    return docs.select("doc_id", grade_chances(model).alias("chances")).select(
        "doc_id", F.aggregate("chances", F.lit(0.0), lambda total, p: total + p).alias("expected_grade"),
        F.col("chances")[1].alias("top_grade_chance"), (F.col("chances")[1] >= 0.5).alias("kept"))
