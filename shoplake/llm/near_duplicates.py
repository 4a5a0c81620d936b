"""Near duplicates: documents whose sets of word runs are alike.

Each document's MinHash signature is cut into bands; documents that agree in a band are candidates, and
candidates are compared on their full sets.  Equal sets are one node, so copies cost nothing more.  Large
buckets are compared block by block in separate tasks, which return links per document, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.batches import raw_texts, slices
from shoplake.llm.components import connected_components
from shoplake.llm.word_hash import mixed, run_hashes, word_hashes

RUN_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
MOST_HASHES = 128
# Documents of a bucket that are compared in one task come from two blocks of about this size.
BLOCK = 256
# Stands for a NULL id, and sorts before all others.
NO_ID = -(1 << 63)


def bands_and_rows(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that still find this share of pairs at this similarity."""
    for rows in range(most_hashes, 0, -1):
        bands = most_hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            return bands, rows
    raise ValueError("too few hashes for this recall")


def gram_set(text: bytes, size: int = RUN_WORDS) -> np.ndarray:
    """Sorted hashes of the text's runs of ``size`` words; of all words together if there are fewer."""
    hashes = word_hashes(text.split())
    return np.unique(run_hashes(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each band of the set's MinHash signature."""
    numbers = np.arange(1, bands * rows + 1, dtype=np.uint64)
    factors, lowest = mixed(numbers) | np.uint64(1), np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 8192):
        part = grams[None, start : start + 8192] * factors[:, None]
        lowest = np.minimum(lowest, (part ^ (part >> np.uint64(31))).min(axis=1))
    table = (lowest * factors).reshape(bands, rows)
    return mixed(table.sum(axis=1) + np.arange(bands, dtype=np.uint64))


def _signatures(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                nodes, all_bands = [], []
                for text in raw_texts(part):
                    grams = gram_set(text, size)
                    nodes.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None)
                    all_bands.append(band_hashes(grams, bands, rows).view(np.int64) if len(grams) else None)
                columns = [pa.array(nodes, pa.int64()), pa.array(all_bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], ["id", "text_key", "node", "bands"])

    return run


def _spread(size: int):
    """Sends each document's set to the block pairs that it takes part in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({
            "bucket": pa.int64(), "low": pa.int32(), "high": pa.int32(), "node": pa.int64(), "block": pa.int32(),
            "copies": pa.int64(), "earlier": pa.list_(pa.int64()), "grams": pa.binary(),
        })
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                rows = []
                for text, row in zip(raw_texts(part), part.drop_columns(["text"]).to_pylist(), strict=True):
                    grams = gram_set(text, size).tobytes()
                    for bucket in row["buckets"]:
                        blocks = -(-bucket["members"] // BLOCK)
                        own = row["node"] % blocks
                        earlier = [b["bucket"] for b in row["buckets"] if b["bucket"] < bucket["bucket"]]
                        for other in range(blocks):
                            low, high = min(own, other), max(own, other)
                            rows.append((bucket["bucket"], low, high, row["node"], own, row["copies"], earlier, grams))
                        if len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), 8192):
        at = slice(*np.searchsorted(column, [start, start + 8192]))
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[at], column[at] - start] = 1
        out += table @ table.T
    return out


def _compare(rows: list[dict], similarity: float) -> Iterator[tuple[int, int, int]]:
    """Links of each node within one block pair (node, links, smallest node of its group here)."""
    rows = list({row["node"]: row for row in rows}.values())
    if len(rows) < 2:
        return
    sets = [np.frombuffer(row["grams"], np.uint64) for row in rows]
    sizes, both = np.array([len(s) for s in sets]), common_counts(sets)
    alike = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-9
    np.fill_diagonal(alike, False)
    if rows[0]["low"] != rows[0]["high"]:  # pairs within a block have a task of their own
        block = np.array([row["block"] for row in rows])
        alike &= block[:, None] != block[None, :]
    nodes = np.array([row["node"] for row in rows])
    roots = nodes.copy()
    while True:  # the smallest node spreads along the links
        least = np.minimum(roots, np.where(alike, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == roots).all():
            break
        roots = least
    # a pair that shares several buckets counts in the first
    numbers: dict[int, int] = {}
    marks = [(i, numbers.setdefault(b, len(numbers))) for i, row in enumerate(rows) for b in row["earlier"]]
    if marks:
        table = np.zeros((len(rows), len(numbers)), np.float32)
        table[tuple(np.array(marks).T)] = 1
        counted = alike & (table @ table.T == 0)
    else:
        counted = alike
    links = counted @ np.array([row["copies"] for row in rows])
    for at in np.flatnonzero(alike.any(axis=1)).tolist():
        yield int(nodes[at]), int(links[at]), int(roots[at])


def _compare_groups(similarity: float):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield from batch.slice(start, 500).to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for _, rows in groupby(rows_of(batches), lambda row: (row["bucket"], row["low"], row["high"])):
            found += _compare(list(rows), similarity)
            if len(found) > 10_000:
                yield _links(found)
                found = []
        yield _links(found)

    return run


def _links(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "root"])


def _keyed(documents: DataFrame, *more: str | Column) -> DataFrame:
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_key"), *more)


def _classes(documents: DataFrame, similarity: float, recall: float, size: int) -> DataFrame:
    """(id, text_key) of every document, with first (the same of its class's first document) and n_links."""
    bands, rows = bands_and_rows(similarity, recall)
    signed = _keyed(documents, "text").mapInArrow(
        _signatures(size, bands, rows), "id long, text_key long, node long, bands array<long>"
    ).checkpoint()
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "text_key")).alias("own"), F.any_value("bands").alias("bands")
    )
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"))
    # of buckets with the same documents, one is enough
    buckets = full.where("members > 1").groupBy("members", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    wanted = members.join(buckets, "bucket").groupBy("node").agg(F.collect_list(F.struct("bucket", "members")).alias("buckets"))
    wanted = wanted.join(nodes.select("node", "copies", "own.*"), "node")
    sets = _keyed(documents, "text").join(wanted, ["id", "text_key"]).select("text", "node", "copies", "buckets").mapInArrow(
        _spread(size), "bucket long, low int, high int, node long, block int, copies long, earlier array<long>, grams binary"
    )
    compared = sets.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        _compare_groups(similarity), "node long, links long, root long"
    ).checkpoint()
    roots = connected_components(compared.select("node", "root"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select("node", "copies", "own").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = placed.groupBy("root").agg(F.min("own").alias("first"))
    classes = placed.join(firsts, "root").join(links, "node", "left").select(
        "node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.drop("bands").join(classes, "node", "left").select(
        "id", "text_key", F.coalesce("first", F.struct("id", "text_key")).alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def find_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, run_words: int = RUN_WORDS
) -> DataFrame:
    """The class of each document, and how many others are as similar as ``similarity`` to it; one row per row.

    Similarity is the Jaccard index of the sets of runs of ``run_words`` words; a shorter
    text is one run.  Returns doc_id, class_id (the smallest doc_id among all that links
    connect) and n_links (copies count).  A pair at the limit is found with probability
    ``recall``, a closer one more surely.  Texts without words are alone; a NULL doc_id
    comes before all others.  Other columns are not read.
    """
    found = _classes(documents, similarity, recall, run_words)
    return found.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("first.id", F.lit(NO_ID)).alias("class_id"), "n_links"
    )


def keep_first_of_each(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The first document, by doc_id, of each class of near duplicates, with all its columns."""
    firsts = _classes(documents, similarity, recall, RUN_WORDS).select(
        F.col("first.id").alias("_class_id"), F.col("first.text_key").alias("_class_text")
    ).distinct()
    keyed = documents.withColumns({"_class_id": F.coalesce("doc_id", F.lit(NO_ID)), "_class_text": F.xxhash64("text")})
    kept = keyed.join(firsts, ["_class_id", "_class_text"], "left_semi")
    return kept.dropDuplicates(["_class_id", "_class_text"]).select(*documents.columns)


def find_near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
