"""A cover tree that finds the largest whole-number inner products inside a window of scores.

Points are lengthened by one component to the norm of the longest, so all lie
on one sphere. A node keeps a centre and its covering radius: no point below it
is further off. Its children cover it with balls of half the radius; points
that no ball gathers are listed in the node itself. On the sphere, the radius
bounds the angle between a query and all points below a node, hence their
inner products, from both sides.

Many queries go down the tree together, each only to the nodes that it needs:
those that lie wholly outside of its window, or can't reach its k-th best score,
are skipped. The children most promising to the queries come first. Listed
points are scored exactly.
"""

from __future__ import annotations

import numpy as np

LISTED = 64
SCORED_AT_ONCE = 512
_TRIES = 16
_EXACT = 2.0 ** 52


class CoverTree:
    """Search tree over whole-number vectors (as doubles), each with an id and a label."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.points, self.ids, self.labels = points, ids, labels
        square = (points * points).sum(axis=1)
        self.longest = float(np.sqrt(square.max()))
        self._lifted = np.column_stack([points, np.sqrt(np.maximum(square.max() - square, 0))])
        self.root = self._node(0, np.arange(len(points)))
        del self._lifted
        largest = np.abs(points).max(initial=0)
        self.points = points.astype(np.int16 if largest < 2 ** 15 else np.int32 if largest < 2 ** 31 else np.float64)

    def _node(self, centre: int, rows: np.ndarray) -> dict:
        away = self._distance(rows, centre)
        radius = float(away.max())
        node = {"centre": centre, "radius": radius, "listed": rows, "children": []}
        if len(rows) <= LISTED or radius == 0:
            return node
        listed, children, fruitless = [], [], 0
        while len(rows) and fruitless < _TRIES:
            near = self._distance(rows, rows[0]) <= radius / 2
            if near.sum() > LISTED // 4:
                children.append(self._node(int(rows[0]), rows[near]))
                fruitless = 0
            else:
                listed.append(rows[near])
                fruitless += 1
            rows = rows[~near]
        node["listed"] = np.concatenate([*listed, rows])
        node["children"] = children
        node["centres"] = np.array([c["centre"] for c in children], dtype=np.int64)
        node["radii"] = np.array([c["radius"] for c in children])
        return node

    def _distance(self, rows: np.ndarray, centre: int) -> np.ndarray:
        apart = self._lifted[rows] - self._lifted[centre]
        return np.sqrt((apart * apart).sum(axis=1))

    def _bounds(self, queries: np.ndarray, lengths: np.ndarray, centres: np.ndarray, radii: np.ndarray):
        """Least and greatest inner product of each query with points within ``radii`` of ``centres``."""
        scale = lengths[:, None] * self.longest
        angle = np.arccos(np.clip(queries @ self.points[centres].T.astype(np.float64) / np.maximum(scale, 1e-300), -1, 1))
        spread = 2 * np.arcsin(np.minimum(radii / max(2 * self.longest, 1e-300), 1)) + 1e-6
        slack = 1 + 1e-9 * scale
        return (scale * np.cos(np.minimum(angle + spread, np.pi)) - slack,
                scale * np.cos(np.maximum(angle - spread, 0)) + slack)

    def search(self, query: np.ndarray, k: int, wanted, low: float, high: float) -> list[tuple]:
        """The k best ``(score, id)`` with ``low <= score <= high``, ties to the smaller id.

        ``wanted`` says, for arrays of ids and labels, which points count.
        """
        _, scores, ids = self.search_all(query[None, :], k, lambda _, ids, labels: wanted(ids, labels),
                                         np.array([low]), np.array([high]))
        return [(int(s), int(i)) for s, i in zip(scores, ids)]

    def search_all(self, queries: np.ndarray, k: int, wanted, low: np.ndarray, high: np.ndarray) -> tuple:
        """The k best points of each query inside its own window, as arrays of query numbers, scores and ids.

        ``wanted`` says, for arrays of query numbers, ids and labels, which pairs count.
        """
        lengths = np.sqrt((queries * queries).sum(axis=1))
        exact = lengths.max(initial=0) * self.longest * queries.shape[1] < _EXACT
        whole = (lambda x: x.astype(np.float64)) if exact else np.frompyfunc(int, 1, 1)   # beyond the exact range of doubles
        asked = whole(queries)
        scores = np.full((len(queries), k), -np.inf, dtype=np.float64 if exact else object)
        ids = np.full((len(queries), k), -1, dtype=np.int64)
        waiting = [(self.root, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while waiting:
            node, asks, most = waiting.pop()
            asks = asks[most >= scores[asks, -1]]
            if not len(asks):
                continue
            for start in range(0, len(node["listed"]), SCORED_AT_ONCE):
                rows = node["listed"][start:start + SCORED_AT_ONCE]
                found = asked[asks] @ whole(self.points[rows]).T
                least = np.maximum(low[asks], scores[asks, -1])
                ask, row = np.nonzero((found >= least[:, None]) & (found <= high[asks][:, None]))
                counts = wanted(asks[ask], self.ids[rows[row]], self.labels[rows[row]])
                ask, row = ask[counts], row[counts]
                _keep_best(scores, ids, asks[ask], found[ask, row], self.ids[rows[row]])
            if node["children"]:
                least, most = self._bounds(queries[asks], lengths[asks], node["centres"], node["radii"])
                possible = (most >= low[asks][:, None]) & (least <= high[asks][:, None])
                for i in np.argsort(most.mean(axis=0)):
                    waiting.append((node["children"][i], asks[possible[:, i]], most[possible[:, i], i]))
        query, place = np.nonzero(scores > -np.inf)
        return query, scores[query, place], ids[query, place]


def _keep_best(scores: np.ndarray, ids: np.ndarray, query: np.ndarray, score: np.ndarray, point: np.ndarray) -> None:
    """Put new hits among the best of their queries, whose rows stay sorted and as long as they are."""
    changed = np.unique(query)
    k = scores.shape[1]
    query = np.concatenate([np.repeat(changed, k), query])
    score = np.concatenate([scores[changed].ravel(), score])
    point = np.concatenate([ids[changed].ravel(), point])
    order = np.lexsort((point, -score, query))
    first = np.searchsorted(query[order], changed)
    best = order[(first[:, None] + np.arange(k)).ravel()]
    scores[changed], ids[changed] = score[best].reshape(-1, k), point[best].reshape(-1, k)
