"""Benchmark decontamination: finds and removes passages of test items in training texts.

A suffix automaton of all items' words follows each text and tells, at every word, how long a passage of an
item ends there.  Passages of ``window`` words, and whole items that are shorter, are leaks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shoplake.llm.batches import raw_texts, slices, with_own_columns
from shoplake.llm.spans import cut_words, merged
from shoplake.llm.suffix_automaton import SuffixAutomaton

WINDOW = 10
# Bytes of item text in one automaton, which takes about fifty times as much memory in each Python worker.
SHARD_BYTES = 4_000_000
# Texts with a larger share of leaked words are dropped whole.
MOST_COVERED = 0.5

# Words are letters and digits, ASCII ones in lower case, and everything beyond ASCII.
_LOWER = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FOUND = "n_words long, spans array<array<int>>, item_ids array<long>"


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()


class LeakFinder:
    """Follows texts with the automaton of one shard of items."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        self.window, self._numbers = window, {}
        known = [(i, [self._numbers.setdefault(w, len(self._numbers)) for w in normalised_words(text)]) for i, text in items]
        known = [(i, words) for i, words in known if words]
        self._automaton = SuffixAutomaton(words for _, words in known)
        self._shortest = min((min(len(words), window) for _, words in known), default=0)
        self._short: dict[int, set[int | None]] = {}  # states of whole items shorter than the window
        self._owners: dict[int, set[int | None]] = {}  # states of windows
        for i, words in known:
            for at, (state, size) in enumerate(self._automaton.matches(words), 1):
                if at >= window:
                    self._owners.setdefault(self._automaton.suffix(state, window), set()).add(i)
                elif at == len(words):
                    self._short.setdefault(self._automaton.suffix(state, at), set()).add(i)
        # for each state, the states of whole short items among its suffixes
        self._ends: dict[int, tuple[int, ...]] = {}

    def _short_ends(self, state: int) -> tuple[int, ...]:
        found = self._ends.get(state)
        if found is None:
            at, out = state, []
            while at > 0:
                if at in self._short:
                    out.append(at)
                at = self._automaton.link[at]
            found = self._ends[state] = tuple(out)
        return found

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Leaked runs of words (start, end), and the ids of the items that they come from."""
        spans, items = [], set()
        if not self._shortest:
            return spans, items
        numbers = np.fromiter(map(self._numbers.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, numbers >= 0, False]))
        automaton, window = self._automaton, self.window
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self._shortest].tolist() if len(edges) else ():
            for at, (state, size) in enumerate(automaton.matches(numbers[start:end].tolist()), start + 1):
                if size >= window:
                    spans.append((at - window, at))
                    items |= self._owners[automaton.suffix(state, window)]
                if self._short:
                    for whole in self._short_ends(state):
                        length = automaton.length[whole]
                        if length <= size:
                            spans.append((at - length, at))
                            items |= self._short[whole]
        return spans, items


@lru_cache(maxsize=1)
def _finder(broadcast, window: int) -> LeakFinder:
    """One finder for all tasks that a Python worker runs."""
    return LeakFinder(broadcast.value, window)


def _shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The items in lists of about ``shard_bytes`` of text each; only one is on the driver at a time."""
    items = benchmark.where(F.octet_length("text") > 0).select("item_id", F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // shard_bytes) or 1
    for k in range(count):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()]


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents with their leaked passages; one row per row.

    ``benchmark`` has item_id and text.  Adds, in place of any columns of these names,
    n_words, spans (runs of leaked words as [start, end), by word number) and item_ids
    (sorted, without NULL).  A NULL text has no words, an item without words none to
    find.  Items beyond ``shard_bytes`` are searched in as many passes as they need.
    """
    added = StructType.fromDDL(FOUND)
    found = documents.drop(*added.names).withColumns({f.name: F.lit(None).cast(f.dataType) for f in added})
    for k, items in enumerate(_shards(benchmark, shard_bytes)):
        if k:
            found = found.checkpoint()
        found = found.mapInArrow(_search(documents.sparkSession.sparkContext.broadcast(items), window), found.schema)
    return found


def _search(broadcast, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(broadcast, window)
        for batch in batches:
            for part in slices(batch):
                rows: tuple[list, list, list] = ([], [], [])
                before = zip(part.column("spans").to_pylist(), part.column("item_ids").to_pylist(), strict=True)
                for text, (old_spans, old_items) in zip(raw_texts(part), before, strict=True):
                    words = normalised_words(text)
                    spans, items = finder.find(words)
                    rows[0].append(len(words))
                    rows[1].append(merged([*map(tuple, old_spans or ()), *spans]))
                    rows[2].append(sorted((items | set(old_items or ())) - {None}))
                kinds = (pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.int64()))
                columns = part.columns[:-3] + [pa.array(x, kind) for x, kind in zip(rows, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return run


def leaked_words(spans: str = "spans") -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_covered: float = MOST_COVERED) -> DataFrame:
    """The documents without leaked passages, and without those whose leaked share of words is above ``most_covered``.

    Columns stay as they are, but for the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                cut = [
                    cut_words(text.encode(), spans, WORD).decode() if spans else text
                    for text, spans in zip(texts, part.column("spans").to_pylist(), strict=True)
                ]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(cut, part.schema.field(at).type))

    def clean(own: DataFrame) -> DataFrame:
        kept = find_leaks(own, benchmark, window).where(leaked_words() <= most_covered * F.col("n_words"))
        return kept.mapInArrow(run, kept.schema)

    return with_own_columns(documents, StructType.fromDDL(FOUND).names, clean)


def leak_digests(found: DataFrame) -> DataFrame:
    """Counts per document of words, leaked words and items, with the SHA-256 of the items' ids (sorted as texts, comma-joined)."""
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", leaked_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (leaked_words() > 0).alias("contaminated"),
    )


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return leak_digests(find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")))
