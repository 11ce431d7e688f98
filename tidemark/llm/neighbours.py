"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are dealt to bands of nearly equal norm. In a shard they are scaled to
its longest and lengthened by one component to norm one. Then the largest inner
product is the smallest Euclidean distance, and the triangle inequality holds.
Lifting long and short vectors together would make all distances alike. A tree
node keeps one vector and the median distance to the others; a side is left out
when it lies further off than ``factor`` times the current k-th distance.
Factor 1 is exact search, smaller factors leave out more.

Each band is hashed into shards of bounded size, and each shard is searched for
all queries, in blocks. A vector that occurs many times is one tree entry with
its smallest ids, as many as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored
from tidemark.session import ship_package

SHARD_ROWS = 10_000
QUERIES_PER_BLOCK = 20_000
LEAF = 128
BANDS_PER_DOUBLING = 4
_ROUNDING = 1e-7


class _Tree:
    """Vantage-point tree over vectors of norm one, searched for many queries at once."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._node(np.arange(len(points)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        away = self._distance(self.points[rows], self.points[rows[:1]])[:, 0]
        middle = np.median(away)
        inside = away <= middle
        if inside.all():
            return rows
        return rows[0], middle, self._node(rows[inside]), self._node(rows[~inside])

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T
        return np.sqrt(np.maximum(square, 0))

    def search(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Rows of the k nearest points of each query, -1 where there are fewer."""
        self.best = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)
        self._visit(self.root, queries, np.arange(len(queries)), factor)
        return self.rows

    def _visit(self, node, queries: np.ndarray, which: np.ndarray, factor: float) -> None:
        if not len(which):
            return
        if isinstance(node, np.ndarray):
            away = np.hstack([self.best[which], self._distance(queries[which], self.points[node])])
            rows = np.hstack([self.rows[which], np.broadcast_to(node, (len(which), len(node)))])
            # Equal distances go to the point that stands first.
            nearest = np.lexsort((rows, np.round(away, 9)), axis=1)[:, :self.best.shape[1]]
            self.best[which] = np.take_along_axis(away, nearest, axis=1)
            self.rows[which] = np.take_along_axis(rows, nearest, axis=1)
            return
        centre, middle, inner, outer = node
        away = self._distance(queries[which], self.points[centre:centre + 1])[:, 0]
        inside = away <= middle
        self._visit(inner, queries, which[inside], factor)
        self._visit(outer, queries, which[~inside], factor)
        reach = factor * self.best[which].max(axis=1) + _ROUNDING
        self._visit(outer, queries, which[inside & (away + reach >= middle)], factor)
        self._visit(inner, queries, which[~inside & (away - reach <= middle)], factor)


def _norms(vectors: np.ndarray) -> np.ndarray:
    most = np.abs(vectors).max(axis=1)
    return most * np.sqrt(((vectors / most[:, None]) ** 2).sum(axis=1))


def _search(k: int, factor: float):
    def run(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("id", kind="stable")
        vectors, first, owner = np.unique(np.array(shard["vector"].tolist(), dtype=np.float64), axis=0,
                                          return_index=True, return_inverse=True)
        # Points in the order of their smallest id, which settles ties.
        place = np.argsort(np.argsort(first))
        vectors, owner = vectors[np.argsort(first)], place[owner.ravel()]
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(vectors) + 1))
        ids = shard["id"].to_numpy()
        queries = np.array(asked["vector"].tolist(), dtype=np.float64)
        points = vectors / _norms(vectors).max()
        rest = np.sqrt(np.maximum(1 - (points * points).sum(axis=1), 0))
        found = _Tree(np.column_stack([points, rest])).search(
            np.column_stack([queries / _norms(queries)[:, None], np.zeros(len(queries))]), k + 1, factor)
        out = []
        for query, vector, rows in zip(asked["id"], queries, found, strict=True):
            rows = rows[rows >= 0]
            with np.errstate(over="ignore", invalid="ignore"):
                scores = (vectors[rows] * vector).sum(axis=1)
            near = [(-score, i, query) for row, score in zip(rows, scores, strict=True)
                    for i in np.unique(ids[order[starts[row]:starts[row + 1]]])[:k + 1] if i != query]
            out += sorted(near)[:k]
        return pd.DataFrame({"query_id": [q for *_, q in out], "vec_id": [i for _, i, _ in out],
                             "score": [-s for s, *_ in out]})
    return run


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, factor: float = 0.6) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products found for each query.

    Queries are the rows where ``is_query`` holds, candidates all rows with
    another id. Ties go to the smaller id. Vectors that are null, empty, zero
    or hold a null or non-finite component take no part, nor do null ids;
    vectors are compared with those of their own length. Repeated rows count
    once. Scores beyond the range of doubles are infinite.
    """
    ship_package(vectors.sparkSession)
    most = F.array_max(F.transform("vector", F.abs))
    usable = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                       is_query.alias("asked"))
        .where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                                  & (F.abs(x) < float("inf")))
               & F.exists("vector", lambda x: x != 0))
        .withColumn("length", F.size("vector")).withColumn("most", most)
        .withColumn("band", F.round(BANDS_PER_DOUBLING * (F.log2("most") + F.log2(F.aggregate(
            "vector", F.lit(0.0), lambda s, x: s + (x / F.col("most")) * (x / F.col("most")))) / 2)).cast("int"))
        .drop("most"), "vectors")
    # Few rows: the range of doubles bounds the number of bands.
    bands = usable.groupBy("length", "band").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    blocks = F.lit(max(1, -(-usable.where("asked").count() // QUERIES_PER_BLOCK))).cast("long")
    part = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    index = (usable.join(bands, ["length", "band"])
             .select("id", "vector", "length", "band", part(F.col("shards")).alias("shard"), every(blocks).alias("block")))
    queries = (usable.where("asked").dropDuplicates(["id"]).drop("band")
               .join(bands.select("length", "band", every(F.col("shards")).alias("shard")), "length")
               .select("band", "shard", part(blocks).alias("block"),
                       *[F.col(c).alias(c) for c in ("id", "vector", "length")]))   # new columns, apart from the index's
    keys = ["length", "band", "shard", "block"]
    found = (index.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInPandas(_search(k, factor), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
