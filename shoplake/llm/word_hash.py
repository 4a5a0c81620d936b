"""Hashes of words and of runs of words, the same in every process."""

from __future__ import annotations

import numpy as np
import xxhash

# Words whose hashes a Python worker keeps; a full cache starts anew.
CACHED_WORDS = 100_000
FACTOR = 0x9E3779B97F4A7C15


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits spread, as the sums of ``run_hashes`` aren't."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; none if there are fewer words."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    whole, done, part, length = None, 0, hashes, 1
    while True:  # joins runs of 1, 2, 4, ... words
        if size & length:
            if whole is None:
                whole = part
            else:
                n = min(len(whole), len(part) - done)
                whole = whole[:n] + part[done : done + n] * np.uint64(pow(FACTOR, done, 1 << 64))
            done += length
        if done == size:
            return mixed(whole)
        part = part[:-length] + part[length:] * np.uint64(pow(FACTOR, length, 1 << 64))
        length *= 2


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words [start, end); equal for equal runs wherever they stand."""
    factor, inverse = np.uint64(FACTOR), np.uint64(pow(FACTOR, -1, 1 << 64))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), factor)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), inverse)])
    below = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]
    return mixed((below[ends] - below[starts]) * back[starts] + (ends - starts).astype(np.uint64))
