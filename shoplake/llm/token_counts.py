"""Token counts by merging whole batches of words at once.

The words of a batch lie end to end in one array of symbols.  Each round finds every word's lowest-ranked
pair and merges all of its occurrences, in all words together, until no word has a pair left to merge.
The symbols that survive are the word's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.batches import slices, texts
from shoplake.llm.byte_bpe import Vocabulary, broadcast_vocabulary, split_words

TOKEN_LIMIT = 512
# Words whose counts a Python worker keeps; a full cache starts anew.  Longer words are never kept.
CACHED_WORDS, CACHED_LENGTH = 400_000, 40
NO_RANK = np.int64(1 << 40)

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class RaggedMerger:
    """Counts the BPE tokens of many words together."""

    def __init__(self, spec: bytes):
        self.vocabulary = vocabulary = Vocabulary(spec)
        self._width = np.int64(max(vocabulary.bytes_of) + 1)
        merges = sorted((a * int(self._width) + b, rank, token) for (a, b), (rank, token) in vocabulary.merges.items())
        self._keys, self._ranks, _ = (np.array(column, np.int64) for column in zip(*merges, strict=True))
        self._merged = np.empty(len(merges), np.int64)  # by rank
        self._merged[self._ranks] = [token for _, _, token in merges]
        self._first = np.array([vocabulary.ids[letter] for letter in vocabulary.letters], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_RANK)

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word."""
        texts = [word.encode() for word in words]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = self._first[np.frombuffer(b"".join(texts), np.uint8)]
        out = sizes.copy()
        word = np.repeat(np.arange(len(texts)), sizes)
        # rank[i]: of the pair that starts at i; none at a word's last symbol
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:]) if len(symbols) else np.empty(0, np.int64)
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            open_words = lowest < NO_RANK
            if not open_words.all():
                keep = np.repeat(open_words, lengths)
                symbols, word, rank = symbols[keep], word[keep], rank[keep]
                lowest, lengths = lowest[open_words], lengths[open_words]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # of overlapping pairs (a a a) every second one merges, from the left
            run = np.r_[True, (hits[1:] != hits[:-1] + 1) | (word[hits[1:]] != word[hits[:-1]])]
            order = np.arange(len(hits))
            hits = hits[(order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0]
            symbols[hits] = self._merged[rank[hits]]
            np.subtract.at(out, word[hits], 1)
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            hits = np.cumsum(keep)[hits] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.r_[hits, hits[hits > 0] - 1]
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return out


class Counter:
    """Token counts of texts, with the counts of words seen before."""

    def __init__(self, spec: bytes):
        self._merger, self._known = RaggedMerger(spec), {}

    def counts(self, texts: list[str]) -> list[int]:
        pieces, specials = [], []
        for text in texts:
            parts = self._merger.vocabulary.parts(text)
            specials.append(len(parts) // 2)
            pieces.append([word for part in parts[::2] for word in split_words(part)])
        if len(self._known) >= CACHED_WORDS:
            self._known = {}
        fresh = list(set().union(*pieces).difference(self._known))
        found = dict(zip(fresh, self._merger.counts(fresh).tolist(), strict=True))
        known = self._known
        known.update(found)
        out = [n + sum(map(known.__getitem__, words)) for n, words in zip(specials, pieces, strict=True)]
        for word in fresh:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out


@lru_cache(maxsize=1)
def counter(spec: bytes) -> Counter:
    """One counter for all tasks that a Python worker runs."""
    return Counter(spec)


def count_tokens(documents: DataFrame, vocabulary, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each document's text, and whether it has more than ``limit`` tokens; one row per row.

    ``vocabulary`` comes from ``broadcast_vocabulary``.  A NULL text counts as empty.
    Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                whole = texts(part)
                tokens = pa.array(count.counts(whole), pa.int64())
                n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                columns = [part.column("doc_id"), n_bytes, tokens, pc.greater(tokens, limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(run, COUNT_SCHEMA)


def count_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, tokens and over-limit flag of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), broadcast_vocabulary(spark))
