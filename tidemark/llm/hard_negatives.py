"""Mine hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Vectors are rounded down to whole steps, so scores are whole numbers and ties
are real ties. An anchor's positives are the best rows of its own label. For
each positive, the negatives are the best rows of other labels whose score lies
between a share of the positive's score and that score itself.

Every row is indexed. Rows are dealt to the nearest of some pivots, which are
taken from the rows themselves, and each pivot's rows to parts of bounded size
with one cover tree each (``cover_tree``). A pivot's covering radius tells which
anchors need it at all: first each anchor asks its nearest pivot for positives,
then only those that could still hold a better one, and for negatives those
whose scores can fall into a window. A vector that occurs many times is indexed
with its smallest ids, as many as a result can hold.

A tree meets the anchors that ask it in lots of bounded size, so a task holds one
tree and one lot at a time, however many rows and anchors there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.cover_tree import CoverTree
from tidemark.llm.storage import stored
from tidemark.session import ship_package

PIVOTS = 256
PART_ROWS = 8192
ASKED_PER_TASK = 5_000
SEARCHED_AT_ONCE = 1_000
MOST_TASKS = 2_000

_HITS = "anchor_id long, asked int, score long, id long"
_LONG = 2 ** 63 - 1


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), width)


def _usable(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str,
            steps: int) -> DataFrame:
    """``id, label_no, is_anchor, vector`` in whole steps, of the rows that can take part."""
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: x * F.lit(float(steps)))
    whole = F.transform("vector", lambda x: F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x))
    return (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label_no"),
                           F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label_no").isNotNull()
                   & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("vector", whole))


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = _matrix(batch["vector"], pivots.shape[1])
            square = ((pivots * pivots).sum(axis=1)[None, :] - 2 * points @ pivots.T)
            nearest = square.argmin(axis=1) if len(points) else np.empty(0, dtype=np.int64)
            away = np.sqrt(((points - pivots[nearest]) ** 2).sum(axis=1))
            yield batch.assign(pivot=nearest, away=away)
    return run


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "label_no"])
    tree = CoverTree(_matrix(rows["vector"], len(rows["vector"].iloc[0])), rows["id"].to_numpy(),
                     rows["label_no"].to_numpy())
    return pd.DataFrame({"part": rows["part"].iloc[:1], "tree": [pickle.dumps(tree)]})


class _Index:
    """Cover trees in a stored table, and what the pivots cover."""

    def __init__(self, rows: DataFrame, width: int, count: int):
        pivots = rows.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, -(-count // PART_ROWS))).select("vector").collect()
        self.pivots = np.array([r["vector"] for r in pivots], dtype=np.float64).reshape(len(pivots), width)
        dealt = stored(rows.mapInPandas(_nearest_pivot(self.pivots), "id long, label_no long, "
                                        "vector array<double>, pivot long, away double"), "dealt-vectors")
        covered = {r["pivot"]: r for r in dealt.groupBy("pivot").agg(F.count("*").alias("n"), F.max("away").alias("far"))
                   .collect()}
        self.radii = np.array([covered[p]["far"] if p in covered else -1.0 for p in range(len(pivots))])
        self.parts = np.array([-(-covered[p]["n"] // PART_ROWS) if p in covered else 0 for p in range(len(pivots))],
                              dtype=np.int64)
        self.first_part = np.cumsum(self.parts) - self.parts
        of_pivot = lambda numbers: F.get(F.array(*map(F.lit, numbers.tolist())), F.col("pivot").cast("int")).cast("long")
        self.trees = stored(dealt.withColumn("part", of_pivot(self.first_part) + F.pmod(F.xxhash64("id"), of_pivot(self.parts)))
                            .groupBy("part").applyInPandas(_tree, "part long, tree binary"), "cover-trees")

    def asked(self, asks: DataFrame, nearest: bool | None) -> DataFrame:
        """Each question once per part that may answer it.

        ``nearest`` limits the pivots to the nearest one, or to the others.
        """
        pivots, radii, counts, firsts = self.pivots, self.radii, self.parts, self.first_part

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                queries = _matrix(batch["vector"], pivots.shape[1])
                middle = queries @ pivots.T
                reach = np.sqrt((queries * queries).sum(axis=1))[:, None] * np.maximum(radii, 0)[None, :]
                slack = 1 + 1e-9 * (np.abs(middle) + reach)
                possible = ((middle + reach + slack >= batch["low"].to_numpy()[:, None])
                            & (middle - reach - slack <= batch["high"].to_numpy()[:, None]) & (radii >= 0))
                if nearest is not None and len(batch):
                    first = np.where(radii >= 0, middle, -np.inf).argmax(axis=1)
                    possible &= (np.arange(len(pivots))[None, :] == first[:, None]) == nearest
                yield batch.assign(parts=[[part for pivot in np.flatnonzero(row)
                                           for part in range(firsts[pivot], firsts[pivot] + counts[pivot])]
                                          for row in possible])
        # Spark repeats the questions, row by row; a batch of them repeated in Python would grow with the index.
        return (asks.mapInPandas(run, f"{_ASK}, parts array<long>")
                .select("anchor_id", "label_no", "vector", "low", "scores", F.explode("parts").alias("part")))

    def answers(self, asks: DataFrame, count: int, search, nearest: bool | None = None) -> DataFrame:
        """The hits that ``search(tree, asks)`` finds for the questions in each part; ``count`` is about how many ask."""
        lots = max(1, -(-count // ASKED_PER_TASK))
        tasks = max(1, min(MOST_TASKS, lots * int(self.parts.sum())))
        asked = self.asked(asks, nearest).withColumn("lot", F.pmod(F.xxhash64("anchor_id"), F.lit(lots)).cast("long"))
        trees = self.trees.withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))))
        by_lot = lambda df: df.repartition(tasks, "part", "lot").groupBy("part", "lot")
        return by_lot(trees).cogroup(by_lot(asked)).applyInPandas(_answers(search), _HITS)


_ASK = "anchor_id long, label_no long, vector array<double>, low double, high double, scores array<long>"


def _answers(search):
    def run(trees: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        hits = [pd.DataFrame({"anchor_id": [], "asked": [], "score": [], "id": []}, dtype="int64")]
        if len(asks):
            tree = pickle.loads(trees["tree"].iloc[0])
            hits += [search(tree, asks.iloc[start:start + SEARCHED_AT_ONCE]) for start in range(0, len(asks), SEARCHED_AT_ONCE)]
        return pd.concat(hits)
    return run


def _hits(asks: pd.DataFrame, asked: np.ndarray, found: tuple) -> pd.DataFrame:
    row, scores, ids = found
    if scores.dtype == object:
        scores = np.array([max(-_LONG, min(_LONG, s)) for s in scores], dtype=np.int64)
    return pd.DataFrame({"anchor_id": asks["anchor_id"].to_numpy()[row], "asked": asked[row], "score": scores.astype(np.int64),
                         "id": ids})


def _positives(k: int):
    def search(tree: CoverTree, asks: pd.DataFrame) -> pd.DataFrame:
        anchors, own = asks["anchor_id"].to_numpy(), asks["label_no"].to_numpy()
        wanted = lambda ask, ids, labels: (labels == own[ask]) & (ids != anchors[ask])
        found = tree.search_all(_matrix(asks["vector"], tree.points.shape[1]), k, wanted, asks["low"].to_numpy(),
                                np.full(len(asks), np.inf))
        return _hits(asks, np.zeros(len(asks), dtype=np.int64), found)
    return search


def _negatives(k: int, least_percent: int, most_percent: int):
    def search(tree: CoverTree, asks: pd.DataFrame) -> pd.DataFrame:
        asked = np.concatenate([np.arange(1, len(scores) + 1) for scores in asks["scores"]])
        asks = asks.explode("scores")
        own = asks["label_no"].to_numpy()
        low = np.array([-(-least_percent * int(score) // 100) for score in asks["scores"]])
        high = np.array([most_percent * int(score) // 100 for score in asks["scores"]])
        found = tree.search_all(_matrix(asks["vector"], tree.points.shape[1]), k,
                                lambda ask, ids, labels: labels != own[ask], low, high)
        return _hits(asks, asked, found)
    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100, steps: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows where ``is_anchor`` holds. Scores are inner products
    of the components times ``steps``, rounded down. A negative scores from
    ``least_percent`` to ``most_percent`` of its positive; ``rank`` starts at 1.
    Ties go to the smaller id.

    Rows take no part if id, label or vector is null, or a component is null or
    not finite. Shorter vectors count as ending in zeros. Rows that repeat an
    id are rows like any other, but never answer an anchor of that id. Scores
    beyond a long are cut to its range. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    usable = _usable(vectors, is_anchor, id_col, vector_col, label_col, steps)
    count, asking, width = usable.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    padded = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    copies = Window.partitionBy("vector", "label_no").orderBy("id")
    index = _Index(padded.drop("is_anchor").withColumn("copy", F.row_number().over(copies))
                   .where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"), width, count)

    anchors = padded.where("is_anchor").select(
        F.col("id").alias("anchor_id"), "label_no", "vector").dropDuplicates(["anchor_id"])
    question = lambda rows, low, high, scores: rows.select(
        "anchor_id", "label_no", "vector", low.cast("double").alias("low"), high.cast("double").alias("high"),
        scores.cast("array<long>").alias("scores"))
    none, endless = F.array(), F.lit(float("inf"))
    near = stored(index.answers(question(anchors, -endless, endless, none), asking, _positives(positives), True),
                  "near-positives")
    known = _best(near, positives).where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("reach"))
    further = index.answers(question(anchors.join(known, "anchor_id", "left"), F.coalesce("reach", -endless), endless, none),
                            asking, _positives(positives), False)
    best = stored(_best(near.unionByName(further), positives), "positives").select(
        "anchor_id", F.col("rank").alias("asked"), F.col("score").alias("positive_score"), F.col("id").alias("positive_id"))
    ranked = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("asked", "positive_score"))).alias("best"))
    shares = lambda percent: F.transform("best.positive_score", lambda score: score * (percent / 100))
    windows = question(anchors.join(ranked, "anchor_id"), F.array_min(shares(least_percent)), F.array_max(shares(most_percent)),
                       F.col("best.positive_score"))
    found = _best(index.answers(windows, asking, _negatives(negatives, least_percent, most_percent)), negatives)
    return found.join(best, ["anchor_id", "asked"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
