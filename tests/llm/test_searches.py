"""Searches against brute force, on small rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm.hard_negatives import CoverTree, Query, mine_hard_negatives
from shoplake.llm.lexical_search import mask_groups, search_documents


def ranked_by_hand(rows, items, most):
    """Scores every document for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, terms(text)) for i, text in rows]
    filled, total = sum(1 for _, words in docs if words), sum(len(words) for _, words in docs)
    holders = Counter(term for _, words in docs for term in set(words))
    out = []
    for item, text in items:
        found = []
        for i, words in docs:
            length = 25 + 75 * len(words) * filled // max(total, 1)
            score = 0
            for term in terms(text):
                if times := words.count(term):
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * times // (1000 * times + 8 * length))
            if score:
                found.append((-score, i is not None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=str)


def test_search_matches_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{k}" for k in range(40)] + ["Öl", "öl", "IT", "it", "x9"]
    text = lambda most: " ".join(draw.choices(words, weights=range(1, 46), k=draw.randrange(most)))
    rows = [(i, text(60)) for i in range(300)] + [(400 + i, "w3 w4, w5") for i in range(30)]  # ties beyond the last rank
    rows += [(None, "w1 w2"), (500, None), (501, ""), (502, "?!"), (503, "w1 " * 30_000), (504, "w1\x00w2")]
    items = [(i, text(12)) for i in range(30)] + [(50, "w3 w4 w5"), (51, None), (52, "-"), (None, "w1"), (53, "unknown"), (54, " ".join(words))]
    documents = spark.createDataFrame([(i, t, 0, "y") for i, t in rows], "doc_id long, text string, score int, item_id string").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for most, item_bytes in ((4, 1 << 20), (10, 700)):  # one search, and several
        got = search_documents(documents, queries, most, item_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == ranked_by_hand(rows, items, most)


def test_masks_of_many_terms():
    present = np.random.default_rng(2).random((90, 300)) < 0.01
    one, masks = mask_groups(present)
    assert (present[:, one[masks]] == present).all() and len(one) == len(np.unique(present, axis=1).T)


def mined_by_hand(rows, every):
    """Scores every row for every anchor."""
    good = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, own, vector in good:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in good)
        positives = [(i, -score) for score, i, label in scored if label == own and i != anchor][:5]
        for positive, best in positives:
            fits = [(i, -score) for score, i, label in scored if label != own and 30 * best <= -100 * score <= 90 * best][:10]
            out += [(anchor, positive, rank, i, best, score) for rank, (i, score) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(4)), (draw.normal(size=6) * draw.choice([0.1, 1, 3])).tolist()) for i in range(500)]
    rows += [(600 + i, i % 2, [1.0, 0.5, 0.0, 0.0, 0.25, 0.0]) for i in range(80)]  # equal vectors: ties
    rows += [(700 + i, i % 4, (np.array(rows[i][2]) + draw.normal(size=6) * 0.01).tolist()) for i in range(60)]
    rows += [(None, 1, [1.0] * 6), (800, None, [1.0] * 6), (801, 1, None), (802, 1, [1.0, None]), (803, 1, [float("nan")] * 6)]
    rows += [(804, 1, [float("inf")] * 6), (805, 1, []), (806, 2, [2.0, 1.0]), (840, 9, [1.0] * 6)]
    table = spark.createDataFrame([(i, n, v, 1) for i, n, v in rows], "vec_id long, label int, embedding array<double>, anchor int").repartition(3)
    for anchor_bytes in (1 << 20, 3000):  # one search, and several
        got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, anchor_bytes=anchor_bytes)
        assert sorted(map(tuple, got.collect())) == mined_by_hand(rows, 20)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_cover_tree_skips_most_of_a_clustered_set():
    draw = np.random.default_rng(4)
    vectors = np.floor(np.repeat(draw.normal(size=(40, 16)) * 500, 50, axis=0) + draw.normal(size=(2000, 16)) * 5)
    tree = CoverTree(np.arange(2000), vectors)
    assert sorted(i for node in tree.nodes for i in node.centres) == list(range(2000))
    query = Query(vectors[0], tree)
    scores = (vectors @ vectors[0]).astype(int).tolist()
    assert query.best([], 5, -(1 << 62), 1 << 62) == sorted((-score, i) for i, score in enumerate(scores))[:5]
    assert sum(len(tree.nodes[k].centres) for k in query._scores) < 400
