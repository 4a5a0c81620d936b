"""Suffix-array deduplication: removes every byte run that occurs twice or more in the corpus.

Each window of bytes holds an anchor, the short run with the smallest hash in it.  Equal windows have equal
anchors at the same place, so only pieces of text around repeated anchors are compared, lined up at their
anchors.  One symbol of every piece is added per round, from the last column to the first: the pieces' order and
their common prefixes follow from those of the round before and from the column as it stands in that order, its
Burrows-Wheeler transform.  Neighbours with a common prefix of a whole window have that window in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplake.llm.batches import raw_texts, slices
from shoplake.llm.spans import merged
from shoplake.session import run_folder

WINDOW, ANCHOR = 200, 32
# Anchors with more occurrences count together with the text on one side of them, which splits their pieces.
MANY = 20_000
# Bytes of text whose anchors are found in one step, and bits for a place among them.
STEP, PLACE_BITS = 1 << 19, 21
# Pieces that are ordered together, and distinct pieces that a task remembers.
PIECES, REMEMBERED = 30_000, 500_000
# Fills the columns outside a piece; no UTF-8 text has this byte.
NOTHING = 0xFF
# Stands for a NULL id, and sorts before all others.
NO_ID = -(1 << 63)
_FACTORS = [pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(65)]


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, for a power of two up to 64."""
    hashes, reach = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    hashes ^= hashes >> np.uint64(29)
    while reach < size:
        hashes = hashes[:-reach] * np.uint64(_FACTORS[reach]) + hashes[reach:]
        reach *= 2
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of windows that share an anchor: text number, first window, windows, place of the anchor, its hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def _step_runs(parts: list[tuple[int, int, bytes]], window: int) -> Runs:
    """The runs of parts of texts (number, place of the part, bytes), none longer than ``STEP`` windows."""
    numbers, places = np.array([p[:2] for p in parts]).T
    sizes = np.array([len(p[2]) for p in parts])
    begins = np.cumsum(sizes) - sizes
    ends = begins + sizes - window + 1
    hashes = run_hashes(np.frombuffer(b"".join(p[2] for p in parts), np.uint8), ANCHOR)
    lowest = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    inside, reach = window - ANCHOR + 1, 1
    while reach < inside:  # the smallest of 1, 2, 4, ... hashes
        step = min(reach, inside - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    edges = np.unique(np.concatenate([np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, begins, ends]))
    start, stop = edges[:-1], edges[1:]
    part = np.searchsorted(begins, start, "right") - 1
    good = start < ends[part]
    start, stop, part = start[good], stop[good], part[good]
    shift, found = places[part] - begins[part], lowest[start]
    place = (found & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return Runs(numbers[part], start + shift, stop - start, place + shift, (found >> np.uint64(PLACE_BITS)).astype(np.int64))


def anchored_runs(texts: list[bytes], window: int = WINDOW) -> Runs:
    """The runs of all texts, a bounded number of bytes at a time."""
    found, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - window + 1, STEP):
            parts.append((number, at, text[at : at + STEP + window - 1]))
            size += len(parts[-1][2])
            if size >= STEP:
                found.append(_step_runs(parts, window))
                parts, size = [], 0
    if parts:
        found.append(_step_runs(parts, window))
    return Runs(*map(np.concatenate, zip(*found, strict=True))) if found else Runs(*(np.empty(0, np.int64),) * 5)


def _signatures(window: int):
    """A hash of each text, and its anchors; those that it has more than once stand there twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = raw_texts(part)
                runs = anchored_runs(texts, window)
                order = np.lexsort((runs.anchor, runs.text))
                text, anchor = runs.text[order], runs.anchor[order]
                third = np.zeros(len(order), bool)
                third[2:] = (text[2:] == text[:-2]) & (anchor[2:] == anchor[:-2])
                text, anchor = text[~third], anchor[~third]
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                wholes = [xxhash.xxh3_64_intdigest(t) - (1 << 63) if len(t) >= window else None for t in texts]
                columns = [pa.array(wholes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchor, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], ["id", "tag", "whole", "anchors"])

    return run


PIECE = "id long, tag int, anchor long, key long, starts array<int>, ahead int, piece binary"


def _split(text: bytes, start: int, windows: int, place: int, window: int) -> Iterator[tuple[int, int, int]]:
    """A run as (anchor, start, windows) by the text before its anchor, and by that behind it for windows without enough before."""
    half = (window - ANCHOR) // 2
    before = min(max(place - half - start + 1, 0), windows)
    if before:
        yield xxhash.xxh3_64_intdigest(text[place - half : place + ANCHOR], 1) - (1 << 63), start, before
    if before < windows:
        yield xxhash.xxh3_64_intdigest(text[place : place + ANCHOR + half], 2) - (1 << 63), start + before, windows - before


def _pieces(window: int):
    """The text of each run whose anchor is repeated.  A piece's text is left out from the third time on in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                texts, rows = raw_texts(part), {}
                runs = anchored_runs(texts, window)
                known = [dict(zip(a, m, strict=True)) for a, m in zip(part.column("anchors").to_pylist(), part.column("many").to_pylist(), strict=True)]
                for number, start, windows, place, anchor in zip(*(column.tolist() for column in runs), strict=True):
                    many = known[number].get(anchor)
                    if many is None:
                        continue
                    text = texts[number]
                    for own, first, count in _split(text, start, windows, place, window) if many else ((anchor, start, windows),):
                        piece = text[first : first + count + window - 1]
                        key = xxhash.xxh3_64_intdigest(piece) - (1 << 63)
                        rows.setdefault((number, own, key), ([], place - first, piece))[0].append(first)
                if len(seen) > REMEMBERED:
                    seen.clear()
                sent = []
                for (_, anchor, key), row in rows.items():
                    times = seen[anchor, key] = seen.get((anchor, key), 0) + 1
                    sent.append(row[2] if times < 3 else None)
                at = pa.array([number for number, _, _ in rows], pa.int64())
                columns = [part.column("id").take(at), part.column("tag").take(at)]
                columns += [pa.array([row[k] for row in rows], pa.int64()) for k in (1, 2)]
                columns += [pa.array([row[0] for row in rows.values()], pa.list_(pa.int32())), pa.array([row[1] for row in rows.values()], pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sent, pa.binary())], ["id", "tag", "anchor", "key", "starts", "ahead", "piece"])

    return run


def shared_windows(pieces: list[bytes], ahead: list[int], window: int = WINDOW) -> np.ndarray:
    """Which windows of the pieces another piece has at the same distance from its anchor (piece, window)."""
    shift = max(ahead) - np.array(ahead)
    ends = shift + [len(piece) for piece in pieces]
    columns = np.full((len(pieces), int(ends.max())), NOTHING, np.uint8)
    for row, first, piece in zip(columns, shift.tolist(), pieces, strict=True):
        row[first : first + len(piece)] = np.frombuffer(piece, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    shared = np.zeros(columns.shape, bool)
    order, prefixes = np.arange(len(pieces)), np.zeros(len(pieces) + 1, np.int16)
    for at in range(len(columns) - 1, -1, -1):
        transform = columns[at][order]
        moved = np.argsort(transform, kind="stable")
        # the common prefix of two neighbours is the least among all that stood between them
        least = np.minimum.reduceat(prefixes, moved + 1)
        transform, order = transform[moved], order[moved]
        prefixes[0] = prefixes[-1] = 0
        prefixes[1:-1] = np.where(transform[1:] == transform[:-1], least[:-1] + 1, 0)
        alike = prefixes >= window
        if alike.any():
            shared[at, order[alike[:-1] | alike[1:]]] = True
    inside = np.arange(len(columns))[:, None]
    shared &= (inside >= shift) & (inside <= ends - window)
    starts = shift + np.arange(int((ends - shift).max()) - window + 1)[:, None]
    return np.take_along_axis(shared, np.minimum(starts, len(columns) - 1), axis=0).T & (starts.T <= (ends - window)[:, None])


def _compare(window: int):
    """The repeated bytes of each distinct piece as [start, end, start, end, ...]; pieces of one anchor come together."""

    def spans(group: list[tuple[int, int, int, bytes, int]]) -> pa.RecordBatch:
        shared = shared_windows([row[3] for row in group], [row[2] for row in group], window)
        for at, row in enumerate(group):
            if row[4] > 1:
                shared[at, : len(row[3]) - window + 1] = True
        edges = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        at, first = np.nonzero(edges == 1)
        found = np.c_[first, np.nonzero(edges == -1)[1] + window - 1]
        rows, firsts = np.unique(at, return_index=True)
        offsets = pa.array(2 * np.r_[firsts, len(at)].astype(np.int32), pa.int32())
        columns = [pa.array([group[i][k] for i in rows], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel(), pa.int32()))], ["anchor", "key", "spans"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple[int, int, int, bytes, int]] = []
        for batch in batches:
            for anchor, key, ahead, piece, times in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if group and group[-1][:2] == (anchor, key):
                    group[-1] = (*group[-1][:4], group[-1][4] + times)
                    continue
                if len(group) >= PIECES and group[-1][0] != anchor:
                    yield spans(group)
                    group = []
                group.append((anchor, key, ahead, piece, times))
        if group:
            yield spans(group)

    return run


def _texts(documents: DataFrame) -> DataFrame:
    """With id and tag, which tells texts of the same id apart."""
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("tag"), "text")


def _repeated_parts(documents: DataFrame, window: int, many: int) -> DataFrame:
    """Per text with repeated bytes (id, tag): where its pieces start and what is repeated in them, or ``copied`` if all is."""
    texts, folder = _texts(documents), run_folder(documents.sparkSession, "shared_substrings")
    signed = texts.mapInArrow(_signatures(window), "id long, tag int, whole long, anchors array<long>").where("whole IS NOT NULL").checkpoint()
    firsts = signed.groupBy("whole").agg(F.min(F.struct("id", "tag")).alias("own"), F.any_value("anchors").alias("anchors"), F.count("*").alias("copies"))
    anchors = firsts.select("own.*", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > many).alias("many"))
    searched = anchors.join(repeated, "anchor").groupBy("id", "tag").agg(F.collect_set(F.struct("anchor", "many")).alias("known"))
    searched = searched.select("id", "tag", F.col("known.anchor").alias("anchors"), F.col("known.many").alias("many"))
    texts.join(searched, ["id", "tag"]).mapInArrow(_pieces(window), PIECE).write.parquet(folder)
    pieces = documents.sparkSession.read.schema(PIECE).parquet(folder)
    compared = pieces.where("piece IS NOT NULL").select("anchor", "key", "ahead", "piece", F.size("starts").alias("times"))
    spans = compared.repartition("anchor").sortWithinPartitions("anchor", "key").mapInArrow(
        _compare(window), "anchor long, key long, spans array<int>"
    )
    found = pieces.select("id", "tag", "anchor", "key", "starts").join(spans, ["anchor", "key"])
    copies = signed.join(firsts.where("copies > 1").select("whole"), "whole").select(
        "id", "tag", F.lit(None).cast("struct<starts:array<int>,spans:array<int>>").alias("part"), F.lit(True).alias("copied")
    )
    found = found.select("id", "tag", F.struct("starts", "spans").alias("part"), F.lit(False).alias("copied")).unionByName(copies)
    return found.groupBy("id", "tag").agg(F.collect_list("part").alias("parts"), F.max("copied").alias("copied"))


def remove_shared_substrings(documents: DataFrame, window: int = WINDOW, many: int = MANY) -> DataFrame:
    """What is left of each document without the bytes that ``window`` bytes found elsewhere too cover; one row per row.

    Texts count in UTF-8; a place elsewhere may be in the same document and may overlap.  Returns doc_id, n_bytes,
    spans (removed runs as [start, end), by byte) and kept (the other bytes, in order; a cut may split a character).
    NULL and short texts are kept, with NULL as empty.  Long texts count whole.  Repeated rows are copies of each
    other, also if their doc_id is NULL.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows: tuple[list, list, list] = ([], [], [])
                found = zip(raw_texts(part), part.column("parts").to_pylist(), part.column("copied").to_pylist(), strict=True)
                for text, parts, copied in found:
                    spans = [[0, len(text)]] if copied else merged(
                        (start + first, start + last)
                        for p in parts or () for start in p["starts"] for first, last in zip(p["spans"][::2], p["spans"][1::2], strict=True)
                    )
                    edges = [0, *(edge for span in spans for edge in span), len(text)]
                    rows[0].append(len(text))
                    rows[1].append(spans)
                    rows[2].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                kinds = (pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(rows, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_bytes", "spans", "kept"])

    # the same columns as in the search, so that both use one exchange of the texts
    texts = _texts(documents).join(_repeated_parts(documents, window, many), ["id", "tag"], "left")
    cleaned = texts.select("id", "text", "parts", "copied").mapInArrow(run, "id long, n_bytes long, spans array<array<long>>, kept binary")
    return cleaned.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "spans", "kept")


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """Bytes, removed bytes and runs of each document, and the SHA-256 of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def shared_substrings_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document has in common with others or with itself."""
    return removal_digests(remove_shared_substrings(spark.read.parquet(f"{folder}/documents.parquet")))
