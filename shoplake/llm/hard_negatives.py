"""Hard-negative mining: rows of other labels that score close below an anchor's best rows of its own label.

Scores are inner products.  Each task puts its rows into cover trees, one per label, after adding a coordinate
that makes all vectors equally long: then the nearest rows are those with the highest inner products.  What a
node covers lies within a radius of its centre, which bounds the scores below it.  An anchor visits nodes from
the highest bound down and skips those that can't hold a score inside its window.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.query_blocks import blocks, first_rows

SCALE, POSITIVES, NEGATIVES = 256, 5, 10
# A negative's score in percent of the positive's.
WINDOW = (30, 90)
# Rows whose trees are in memory together, and bytes of anchors that one search takes.
TREE_ROWS, ANCHOR_BYTES = 4096, 32_000_000
# Inner products of shorter vectors are exact in double precision.
LONGEST = 9e7
# An id that no row has.
NO_ID = -(1 << 63)
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Node(NamedTuple):
    """Rows that are centres, and how far the rows below each of them reach; ``below`` is -1 where there are none."""

    centres: np.ndarray
    reach: np.ndarray
    below: np.ndarray


class CoverTree:
    """Each row is the centre of one place in the tree; a level's radius is half of that above it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = (vectors**2).sum(axis=1)
        self._points = np.c_[vectors, np.sqrt(lengths.max() - lengths)]
        self.nodes: list[Node] = []
        rows = np.arange(len(ids))
        waiting = [(rows, self._distances(0, rows).max() / 2, None)]
        while waiting:
            rows, radius, place = waiting.pop()
            if place:
                self.nodes[place[0]].below[place[1]] = len(self.nodes)
            waiting += self._add(rows, radius)

    def _distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self._points[rows] - self._points[centre]) ** 2).sum(axis=1))

    def _add(self, rows: np.ndarray, radius: float) -> list[tuple[np.ndarray, float, tuple[int, int]]]:
        """Add a node over ``rows``; returns what is to go below it."""
        number, centres, reach, lower = len(self.nodes), [], [], []
        if radius < 0.5:  # different vectors are at least 1 apart
            centres, reach = rows, np.zeros(len(rows))
        else:
            while len(rows):
                far = self._distances(rows[0], rows)
                covered = far <= radius
                covered[0] = True
                members = rows[covered][1:]
                if len(members):
                    lower.append((members, radius / 2, (number, len(centres))))
                centres.append(rows[0])
                reach.append(far[covered].max())
                rows = rows[~covered]
        self.nodes.append(Node(np.array(centres), np.array(reach), np.full(len(centres), -1)))
        return lower


class Query:
    """An anchor's vector, and its scores at the nodes that it has visited."""

    def __init__(self, vector: np.ndarray, tree: CoverTree):
        self.vector, self.length, self.tree = vector, float(np.sqrt(vector @ vector)), tree
        self._scores: dict[int, np.ndarray] = {}

    def scores(self, node: int) -> np.ndarray:
        if node not in self._scores:
            self._scores[node] = (self.tree.vectors[self.tree.nodes[node].centres] @ self.vector).astype(np.int64)
        return self._scores[node]

    def best(self, known: list[tuple[int, int]], most: int, low: int, high: int, leave_out: int = NO_ID) -> list[tuple[int, int]]:
        """The first ``most`` (-score, id) with scores from ``low`` to ``high`` among the tree's rows and those known."""
        waiting = [(-np.inf, 0)]
        while waiting:
            bound, at = heappop(waiting)
            needed = max(low, -known[-1][0]) if len(known) == most else low
            if -bound < needed:
                break
            node, scores = self.tree.nodes[at], self.scores(at)
            ids = self.tree.ids[node.centres]
            fits = np.flatnonzero((scores >= needed) & (scores <= high) & (ids != leave_out))
            if len(fits):
                first = fits[np.lexsort((ids[fits], -scores[fits]))[:most]]
                known = sorted([*known, *zip((-scores[first]).tolist(), ids[first].tolist(), strict=True)])[:most]
            spread = self.length * node.reach + 1
            for k in np.flatnonzero((node.below >= 0) & (scores + spread >= needed) & (scores - spread <= high)).tolist():
                heappush(waiting, (-(scores[k] + spread[k]), int(node.below[k])))
        return known


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _forests(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[dict[int, CoverTree]]:
    """Trees by label, over a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TREE_ROWS):
            part = batch.slice(start, TREE_ROWS)
            ids, labels, vectors = part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width)
            yield {label: CoverTree(ids[labels == label], vectors[labels == label]) for label in np.unique(labels).tolist()}


def _searches(forest: dict[int, CoverTree], anchors: list[tuple[int, int, np.ndarray]], same: bool) -> Iterator[tuple[int, Query]]:
    """Each anchor's number with a query for each tree of its own label, or of the others."""
    for label, tree in forest.items():
        for i, (_, own, vector) in enumerate(anchors):
            if (own == label) == same:
                yield i, Query(np.pad(vector, (0, tree.vectors.shape[1] - len(vector))), tree)


def _find_positives(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, width = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in anchors]
        for forest in _forests(batches, width):
            for i, query in _searches(forest, anchors, same=True):
                best[i] = query.best(best[i], most, -(1 << 63), (1 << 63) - 1, leave_out=anchors[i][0])
        yield _found((i, 0, row, -score) for i, rows in enumerate(best) for score, row in rows)

    return run


def _find_negatives(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, width, windows = shared.value
        best: dict[tuple[int, int], list[tuple[int, int]]] = {(i, k): [] for i, own in windows.items() for k in own}
        for forest in _forests(batches, width):
            for i, query in _searches(forest, anchors, same=False):
                for k, (low, high) in windows.get(i, {}).items():
                    best[i, k] = query.best(best[i, k], most, low, high)
        yield _found((i, k, row, -score) for (i, k), rows in best.items() for score, row in rows)

    return run


def _found(rows: Iterator[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "id", "score"])


FOUND = "anchor long, positive long, id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW, anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives`` best rows of its own label.

    ``embeddings`` has vec_id, label and embedding, ``anchors`` says which rows are anchors.  A component x counts
    as floor(256 x), so that scores are whole numbers; higher scores come first, then smaller ids.  A negative's
    score lies within the ``window``, in percent of the positive's.

    Rows take no part if id, label, vector or a component is NULL or not finite, or if the vector is longer than
    ``LONGEST``.  Shorter vectors are filled up with zeros, empty ones score 0.  Repeated rows take
    a rank each, repeated anchors are answered once, and no row with an anchor's id is its positive.  Anchors
    without positives, or without rows inside the window, have no rows.  Other columns are not read.
    """
    spark, results = embeddings.sparkSession, []
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"), anchors.alias("wanted")
    ).where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < LONGEST**2)
    size = F.size("vector") * 8 + 100
    for block in blocks(rows.where("wanted").select("id", "label", "vector"), size, anchor_bytes):
        known = [(row.id, row.label, np.array(row.vector, float)) for row in block]
        width = max(len(vector) for _, _, vector in known)
        shared = spark.sparkContext.broadcast((known, width))
        same = first_rows(rows.mapInArrow(_find_positives(shared, positives), FOUND), ["anchor"], [F.desc("score"), F.asc("id")], positives)
        pairs = same.select("anchor", F.col("rank").alias("positive"), "id", "score").collect()  # a few for each anchor of the block
        windows: dict[int, dict[int, tuple[int, int]]] = {}
        for i, k, _, score in pairs:
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            if low <= high:
                windows.setdefault(i, {})[k] = (low, high)
        shared = spark.sparkContext.broadcast((known, width, windows))
        other = first_rows(
            rows.mapInArrow(_find_negatives(shared, negatives), FOUND), ["anchor", "positive"], [F.desc("score"), F.asc("id")], negatives
        )
        names = spark.createDataFrame(
            [(i, k, known[i][0], row, score) for i, k, row, score in pairs],
            "anchor long, positive long, anchor_id long, positive_id long, positive_score long",
        )
        results.append(other.join(F.broadcast(names), ["anchor", "positive"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ))
    result = spark.createDataFrame([], MINED)
    for found in results:
        result = result.unionByName(found)
    return result
