"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

Anchors are joined by a spanning tree of short edges.  If the scores of all candidates are known
at an anchor, they are bounded at the next one: an inner product changes by at most the distance
of the two anchors times the candidate's norm.  Walking down the tree, only candidates whose
bounds overlap the scores that are asked for get scored again; the others pass their bounds on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.documents import stored
from cardsentry.llm.vectors import in_blocks, integer_vectors, matrix, ranked, sizes

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # percent of the positive's score
SCORED = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Anchor, parent and distance, parents first; the first anchor is its own parent."""
    square = (anchors**2).sum(axis=1)
    distance, parent = np.full(len(anchors), np.inf), np.zeros(len(anchors), dtype=np.int64)
    open_ = np.ones(len(anchors), dtype=bool)
    now = 0
    for _ in range(len(anchors)):
        yield now, int(parent[now]), float(np.sqrt(distance[now])) if np.isfinite(distance[now]) else 0.0
        open_[now] = False
        away = np.maximum(square + square[now] - 2 * (anchors @ anchors[now]), 0)
        closer = open_ & (away < distance)
        distance[closer], parent[closer] = away[closer], now
        now = int(np.where(open_, distance, np.inf).argmin())


class TreeScores:
    """Bounds for the scores of all candidates, anchor by anchor along the tree."""

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray):
        self.anchors, self.candidates = anchors, candidates
        self.norms = np.sqrt((candidates**2).sum(axis=1)) * (1 + 1e-12)
        self.children = np.zeros(len(anchors), dtype=np.int64)
        self.tree = list(spanning_tree(anchors))
        for _, parent, _ in self.tree[1:]:
            self.children[parent] += 1
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __iter__(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the lower and upper bounds of its scores, which ``rescore`` makes exact."""
        for anchor, parent, distance in self.tree:
            if anchor == parent:
                low = self.candidates @ self.anchors[anchor]
                self.known[anchor] = low, low.copy()
            else:
                low, high = self.known[parent]
                reach = self.norms * distance * (1 + 1e-9) + 1e-6
                self.known[anchor] = low - reach, high + reach
                self.children[parent] -= 1
                if not self.children[parent]:
                    del self.known[parent]
            yield anchor, *self.known[anchor]
            if not self.children[anchor]:
                self.known.pop(anchor, None)

    def rescore(self, anchor: int, which: np.ndarray) -> np.ndarray:
        """Exact scores of some candidates."""
        scores = self.candidates[which] @ self.anchors[anchor]
        low, high = self.known[anchor]
        low[which] = high[which] = scores
        return scores.astype(np.int64)


def _table(rows: list[tuple]) -> pa.Table:
    names = [field.split()[0] for field in SCORED.split(", ")]
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _best(scores: np.ndarray, ids: np.ndarray, first: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:first]


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: float = 256) -> DataFrame:
    """For each anchor and each of its positives, the best negatives within a window of scores.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on ``vec_id``.
    Each component x counts as floor(scale * x) and a score is an inner product; equal scores are
    ranked by id.  The positives are the ``positives`` best other rows with the anchor's label.  A
    negative has another label and a score from ``window[0]`` to ``window[1]`` percent of the
    positive's score; the ``negatives`` best are returned with their ``rank``.  A positive without
    any gives no row.  Rows lacking an id, a label or a vector, or with a null or non-finite
    component, take no part; a repeated id counts once.
    """
    vectors = stored(integer_vectors(rows, "embedding", scale, {"vec_id": "vec_id", "label": "label"}), "labelled-vectors")
    n, n_anchors, dims = sizes(vectors, is_anchor)
    candidates = vectors.withColumnRenamed("vec_id", "id")
    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "id")
    least, most = window

    def alike(anchors: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        scores, found = TreeScores(matrix(anchors, dims), matrix(others, dims)), []
        for a, low, high in scores:
            same = np.flatnonzero((labels == own_labels[a]) & (ids != own_ids[a]))
            if not len(same):
                continue
            # So many candidates reach this score for certain.
            enough = np.partition(low[same], -positives)[-positives] if len(same) > positives else -np.inf
            same = same[high[same] >= enough]
            score = scores.rescore(a, same)
            best = _best(score, ids[same], positives)
            found.append((np.full(len(best), own_ids[a]), ids[same[best]], score[best], ids[same[best]], score[best]))
        return _table(found)

    def unlike(anchors: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        own_ids, own_labels, pairs = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        scores, found = TreeScores(matrix(anchors, dims), matrix(others, dims)), []
        for a, low, high in scores:
            wanted = [(p["positive_id"], p["positive_score"]) for p in pairs[a] if p["positive_score"] >= 0]
            if not wanted:
                continue  # below zero, the window is empty
            lowest, highest = min(s for _, s in wanted) * least / 100, max(s for _, s in wanted) * most / 100
            near = np.flatnonzero((labels != own_labels[a]) & (high >= lowest - 1) & (low <= highest + 1))
            score = scores.rescore(a, near)
            for positive, limit in wanted:
                inside = np.flatnonzero((100 * score >= least * limit) & (100 * score <= most * limit))
                best = inside[_best(score[inside], ids[near[inside]], negatives)]
                same = np.ones(len(best), dtype=np.int64)
                found.append((same * own_ids[a], same * positive, same * limit, ids[near[best]], score[best]))
        return _table(found)

    best = ranked(in_blocks(anchors, candidates, n, n_anchors, dims, alike, SCORED), ["anchor_id"], "score", "other_id", positives)
    found = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(found, "id"), "anchors")
    result = ranked(in_blocks(asked, candidates, n, n_anchors, dims, unlike, SCORED), ["anchor_id", "positive_id"], "score", "other_id", negatives)
    return result.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
