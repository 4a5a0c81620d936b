"""BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of every prefix of a word ends in exactly one token, and that token is the only one
that ends there and is *compatible* with the last token of the prefix before it: encoding the two
tokens' joined text gives the same two tokens back.  So one pass over a word's suffix matches stores the
last token of each prefix, and back-pointers from the end give the exact ids, in time linear in the word.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.batches import slices, texts
from shoplake.llm.byte_bpe import Vocabulary, broadcast_vocabulary, split_words

# Words whose ids a Python worker keeps until its task ends (about 100 MB); a full cache starts anew.  Longer words
# are never kept.
CACHED_WORDS, CACHED_LENGTH, CACHED_PAIRS = 500_000, 40, 300_000
NEVER = 1 << 60

CODED_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>, decoded string"
DIGEST_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Coder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: bytes):
        super().__init__()
        self.vocabulary = vocabulary = Vocabulary(spec)
        self._pairs = {pair: rank for pair, (rank, _) in vocabulary.merges.items()}
        self._born = {token: (rank, *pair) for pair, (rank, token) in vocabulary.merges.items()}
        self._fits: dict[int, bool] = {}
        self._letters = {b: letter for b, letter in enumerate(vocabulary.letters)}
        self._suffixes = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self._suffixes.add_word(token, (i, len(token)))
        self._suffixes.make_automaton()
        self._sizes = {i: len(token) for token, i in vocabulary.ids.items()}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two adjacent tokens.

        Undoes the merges that made the two tokens, latest first.  At each point in time one symbol ends and
        one begins at the border; had their pair merged before either was merged away, the tokens would differ.
        """
        born, pairs = self._born, self._pairs
        left_until = right_until = NEVER
        while True:
            rank = pairs.get((left, right), NEVER)
            # of equal merges side by side, the leftmost comes first
            if rank < left_until and rank <= right_until and rank != NEVER:
                return False
            a, b = born.get(left), born.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def _word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1").translate(self._letters)
        # the last token of each prefix; the empty prefix has none, and any token may follow it
        last, fits, stop = [-1], self._fits, 0
        for end, (token, length) in self._suffixes.iter(text):
            if end < stop:
                continue
            before = last[stop + 1 - length]
            if before >= 0:
                pair = before << 32 | token
                good = fits.get(pair)
                if good is None:
                    if len(fits) >= CACHED_PAIRS:
                        fits.clear()
                    good = fits[pair] = self._compatible(before, token)
                if not good:
                    continue
            last.append(token)
            stop += 1
        out, sizes = [], self._sizes
        while stop:
            token = last[stop]
            out.append(token)
            stop -= sizes[token]
        out.reverse()
        return array("I", out).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._word(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens written in it are taken as such."""
        out = []
        for k, part in enumerate(self.vocabulary.parts(text)):
            out.append(self.vocabulary.special[part].to_bytes(4, "little") if k % 2 else b"".join(map(self.__getitem__, split_words(part))))
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids))


def encode_documents(documents: DataFrame, vocabulary, digests: bool = False) -> DataFrame:
    """Encode each document's text and decode the ids again; one row per row.

    ``vocabulary`` comes from ``broadcast_vocabulary``.  Returns doc_id, n_tokens, and
    the ids with the decoded text, or with ``digests`` the SHA-256 of both.  A NULL
    text counts as empty and has no tokens.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Coder(vocabulary.value)  # goes with its task: idle workers outlive their stage, and others need the memory
        for batch in batches:
            for part in slices(batch):
                rows: tuple[list, list, list] = ([], [], [])
                for text in texts(part):
                    ids = code.encode(text)
                    numbers = np.frombuffer(ids, "<u4")
                    decoded = code.decode(numbers.tolist())
                    rows[0].append(len(numbers))
                    rows[1].append(hashlib.sha256(ids).hexdigest() if digests else numbers.astype("i4"))
                    rows[2].append(hashlib.sha256(decoded).hexdigest() if digests else decoded.decode("utf-8", "replace"))
                kinds = (pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string())
                names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "token_ids", "decoded"]
                columns = [pa.array(values, kind) for values, kind in zip(rows, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(run, DIGEST_SCHEMA if digests else CODED_SCHEMA)


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), broadcast_vocabulary(spark), digests=True)
