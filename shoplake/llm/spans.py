"""Cutting runs of words out of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable


def merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """The spans (start, end) in order, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def cut_words(text: bytes, spans: list[list[int]], word: re.Pattern[bytes]) -> bytes:
    """The text without the words in ``spans`` (by number, disjoint, in order) and what stands behind each of them."""
    if not spans:
        return text
    starts = [found.start() for found in word.finditer(text)] + [len(text)]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at : starts[start]])
        at = starts[end]
    return b"".join([*out, text[at:]])
