"""Ranked lexical search: the documents that score highest for the terms of each item.

Documents that hold the same terms of an item form one group, named by a bit mask.  The terms' best scores
give each mask a bound; masks are looked at from the highest bound down, until no other can reach the item's
first documents.  One pass over the documents counts terms, a second one searches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.batches import raw_texts, slices
from shoplake.llm.decontaminate import normalised_words
from shoplake.llm.query_blocks import blocks, first_rows

MOST = 10
# Bytes of item text that one search takes; more items need more searches.
ITEM_BYTES = 1_000_000
# Terms times documents in the table of scores of one step (four bytes each).
CELLS = 1 << 24
# Masks that are looked at together.
STEP = 32
# Stands for a NULL id, and sorts before all others.
NO_ID = -(1 << 63)
RANKED = "item_id long, rank int, doc_id long, score long"


def term_counts(part: pa.RecordBatch, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and (text, term, occurrences) of the terms that have a number."""
    words = [normalised_words(text) for text in raw_texts(part)]
    sizes = np.array([len(w) for w in words], np.int64)
    terms = np.fromiter(map(numbers.get, chain.from_iterable(words), repeat(-1)), np.int64, int(sizes.sum()))
    known = terms >= 0
    pairs, times = np.unique(np.repeat(np.arange(len(words)), sizes)[known] * len(numbers) + terms[known], return_counts=True)
    return sizes, pairs // len(numbers), pairs % len(numbers), times


def _count(shared):
    """Documents with each term; as terms -1 and -2 the documents with any term, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, filled, total = shared.value, 0, 0
        holders = np.zeros(len(numbers), np.int64)
        for batch in batches:
            for part in slices(batch):
                sizes, _, terms, _ = term_counts(part, numbers)
                holders += np.bincount(terms, minlength=len(numbers))
                filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        counts = np.r_[total, filled, holders]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(numbers))), pa.array(counts)], ["term", "n"])

    return run


def mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a table of terms by documents: one document of each distinct mask, and the mask's number for each document."""
    codes = np.zeros(present.shape[1], np.int64)
    for start in range(0, len(present), 32):
        bits = present[start : start + 32]
        mask = (np.int64(1) << np.arange(len(bits))) @ bits
        _, one, codes = np.unique(codes << 32 | mask, return_index=True, return_inverse=True)
    return one, codes


class ItemSearch:
    """The best documents of one item so far."""

    def __init__(self, terms: list[int], weights: list[int], most: int):
        self.terms, self.weights, self.most = np.array(terms, np.int64), np.array(weights, np.int64), most
        self.best: list[tuple[int, int]] = []  # (-score, doc_id), in order

    def look_at(self, table: np.ndarray, ids: np.ndarray) -> None:
        """Search more documents: ``table`` has the score of each term (before its weight) in each of them."""
        parts = table[self.terms]
        one, masks = mask_groups(parts > 0)
        bounds = (self.weights * parts.max(axis=1)) @ (parts[:, one] > 0)
        order = np.argsort(-bounds, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        place = place[masks]
        for start in range(0, len(order), STEP):
            needed = -self.best[-1][0] if len(self.best) == self.most else 1
            if bounds[order[start]] < needed:
                return
            at = np.flatnonzero((place >= start) & (place < start + STEP))
            scores = self.weights @ parts[:, at]
            at, scores = at[scores >= needed], scores[scores >= needed]
            first = np.lexsort((ids[at], -scores))[: self.most]
            found = zip((-scores[first]).tolist(), ids[at[first]].tolist(), strict=True)
            self.best = sorted([*self.best, *found])[: self.most]


def _search(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, items, filled, total = shared.value
        searches = [ItemSearch(terms, weights, most) for terms, weights in items]
        step = max(1, CELLS // max(1, len(numbers)))
        for batch in batches:
            for piece in slices(batch):
                for start in range(0, piece.num_rows, step):
                    part = piece.slice(start, step)
                    sizes, rows, terms, times = term_counts(part, numbers)
                    if not len(rows):
                        continue
                    lengths = np.array([25 + 75 * n * filled // total for n in sizes.tolist()], np.int64)
                    table = np.zeros((len(numbers), part.num_rows), np.int32)
                    table[terms, rows] = 1_000_000_000 * times // (1000 * times + 8 * lengths[rows])
                    ids = part.column("id").to_numpy()
                    for search in searches:
                        search.look_at(table, ids)
        found = [(i, doc, -score) for i, search in enumerate(searches) for score, doc in search.best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "id", "score"])

    return run


def search_documents(documents: DataFrame, items: DataFrame, most: int = MOST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item (item_id, text), ranked from 1.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.  A term
    weighs the more, the fewer documents hold it; each occurrence adds less than the one before, and less in
    longer documents.  Equal scores are ranked by doc_id, a NULL one first.  Texts that are NULL or empty have
    no terms: such documents are not found and do not count, and such items find nothing.  Long texts count
    whole.  Repeated documents each take a rank, repeated items are answered once; other columns are not read.
    """
    spark, answers = documents.sparkSession, []
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    queries = items.select("item_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") > 0)
    for block in blocks(queries, F.octet_length("text"), item_bytes):
        wanted = [(row.item_id, Counter(normalised_words(bytes(row.text)))) for row in block]
        wanted = [(item, terms) for item, terms in wanted if terms]
        numbers = {term: i for i, term in enumerate(sorted({term for _, terms in wanted for term in terms}))}
        if not numbers:
            continue
        counts = texts.mapInArrow(_count(spark.sparkContext.broadcast(numbers)), "term long, n long").groupBy("term").agg(F.sum("n"))
        counts = dict(map(tuple, counts.collect()))  # one row per term of the block
        filled, total = counts.get(-1, 0), counts.get(-2, 0)
        weights = {term: math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, 0) + 1))) for term, i in numbers.items()}
        searches = [([numbers[t] for t in terms], [weights[t] * n for t, n in terms.items()]) for _, terms in wanted]
        shared = spark.sparkContext.broadcast((numbers, searches, filled, total))
        found = texts.mapInArrow(_search(shared, most), "item long, id long, score long")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], "item long, item_id long")
        ranked = first_rows(found, ["item"], [F.desc("score"), F.asc("id")], most)
        answers.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"))
    result = spark.createDataFrame([], RANKED)
    for answer in answers:
        result = result.unionByName(answer)
    return result


def search_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
