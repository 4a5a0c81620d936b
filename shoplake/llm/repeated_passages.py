"""Substring deduplication: removes passages that occurred earlier in the corpus.

Every window of words holds an anchor: the short run with the smallest hash in it.  Equal windows have equal
anchors, so only windows whose anchor occurs twice in the corpus can be repeated.  Those are hashed and
grouped, and each is removed wherever an earlier document, or the same one further up, has it too.  Texts
with the same words count as one in this search; all but the first are removed whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.batches import raw_texts, slices
from shoplake.llm.spans import cut_words, merged
from shoplake.llm.word_hash import run_hashes, span_hashes, word_hashes

WINDOW, ANCHOR = 20, 6
# An anchor's hash keeps the other bits of 64.
PLACE_BITS = 20
WORD = re.compile(rb"[^ \t-\r]+")
# Stands for a NULL id, and sorts before all others.
NO_ID = -(1 << 63)


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, its anchor's hash in the upper bits and the anchor's place in the lower ones."""
    runs = run_hashes(hashes, ANCHOR)
    lowest = runs >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(runs), dtype=np.uint64) % np.uint64(1 << PLACE_BITS)
    inside, reach = window - ANCHOR + 1, 1
    if len(runs) < inside:
        return lowest[:0]
    while reach < inside:  # the smallest of 1, 2, 4, ... runs
        step = min(reach, inside - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return lowest


def _values(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(PLACE_BITS)).view(np.int64)


def _signatures(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                wholes, all_anchors = [], []
                for text in raw_texts(part):
                    hashes = word_hashes(text.split())
                    anchors = _window_anchors(hashes, window)
                    wholes.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(anchors) else None)
                    all_anchors.append(_values(np.unique(anchors)))
                columns = [pa.array(wholes, pa.int64()), pa.array(all_anchors, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], ["id", "tag", "whole", "anchors"])

    return run


def _windows(window: int):
    """Hash and first word of each window whose anchor is repeated; ``again`` if the text has the window further up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                rows, known = [], part.column("known")
                for at, text in enumerate(raw_texts(part)):
                    hashes = word_hashes(text.split())
                    anchors = _values(_window_anchors(hashes, window))
                    starts = np.flatnonzero(np.isin(anchors, known[at].values.to_numpy(zero_copy_only=False)))
                    found = span_hashes(hashes, starts, starts + window).view(np.int64)
                    again = np.ones(len(found), bool)
                    again[np.unique(found, return_index=True)[1]] = False
                    rows.append((found, starts.astype(np.int32), again))
                row = pa.array(np.repeat(np.arange(part.num_rows), [len(r[0]) for r in rows]))
                columns = [part.column("id").take(row), part.column("tag").take(row)]
                columns += [pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "tag", "hash", "start", "again"])

    return run


def _keyed(documents: DataFrame, *more: str | Column) -> DataFrame:
    """With id and tag, which tells texts of the same id apart."""
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("tag"), *more)


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per text with repeated windows (id, tag): the ``starts`` of those by word number, or ``copied`` if an earlier text has all its words.

    ``texts`` comes from ``_keyed`` with the text.  Join the result to the same columns: both then use one exchange of the texts.
    """
    signed = texts.select("id", "tag", "text").mapInArrow(
        _signatures(window), "id long, tag int, whole long, anchors array<long>"
    ).where("whole IS NOT NULL").checkpoint()
    firsts = signed.groupBy("whole").agg(F.min(F.struct("id", "tag")).alias("own"), F.any_value("anchors").alias("anchors"))
    anchors = firsts.select("own.*", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    searched = anchors.join(repeated, "anchor").groupBy("id", "tag").agg(F.collect_set("anchor").alias("known"))
    windows = texts.join(searched, ["id", "tag"]).mapInArrow(
        _windows(window), "id long, tag int, hash long, start int, again boolean"
    )
    earliest = windows.groupBy("hash").agg(F.min("id").alias("earliest"))
    spans = windows.join(earliest, "hash").where("again OR earliest < id").groupBy("id", "tag").agg(
        F.collect_list("start").alias("starts"), F.lit(False).alias("copied")
    )
    copies = signed.join(firsts.select("whole", F.col("own.id").alias("first")), "whole").where("first < id")
    return spans.unionByName(
        copies.select("id", "tag").distinct().select("*", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copied"))
    )


def _spans(part: pa.RecordBatch, window: int) -> Iterator[tuple[bytes, list[list[int]]]]:
    """Each text with its repeated runs of words (start, end)."""
    rows = zip(raw_texts(part), part.column("starts").to_pylist(), part.column("copied").to_pylist(), strict=True)
    for text, starts, copied in rows:
        yield text, [[0, len(text.split())]] if copied else merged((start, start + window) for start in starts or ())


def find_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words, removed words and the SHA-256 of the kept words (joined by one blank) of each document; one row per row.

    A word is removed if a run of ``window`` words that covers it also starts earlier: in a
    document with a smaller doc_id, or further up in the same one.  A NULL doc_id comes
    before all others, a NULL text has no words.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text, spans in _spans(part, window):
                    words = text.split()
                    removed = sum(end - start for start, end in spans)
                    for start, end in reversed(spans):
                        del words[start:end]
                    rows.append((len(words) + removed, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    texts = _keyed(documents, "text")
    found = texts.join(repeated_windows(texts, window), ["id", "tag"], "left")
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "starts", "copied").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without repeated passages; those that have no words left go.  Columns stay as they are, but for the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                cut = [cut_words(text, spans, WORD) for text, spans in _spans(part, window)]
                whole = pa.RecordBatch.from_arrays([pa.array(cut, pa.binary()).cast(pa.string()), part.column("others")], ["text", "others"])
                yield whole.filter(pa.array([bool(text.strip()) for text in cut]))

    others = F.struct(*(name for name in documents.columns if name != "text")).alias("others")
    texts = _keyed(documents, "text", others)
    found = texts.join(repeated_windows(texts, window), ["id", "tag"], "left")
    cut = found.select("text", "others", "starts", "copied").mapInArrow(run, texts.select("text", "others").schema)
    return cut.select(*(F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in documents.columns))


def find_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What substring deduplication removes from every document."""
    return find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
