"""What byte-level BPE vocabularies (``tokenizers`` JSON files) hold, and how they cut a text into words.

A file is read once on the driver and broadcast: a vocabulary has a fixed size (a few MB), whatever the corpus.
"""

from __future__ import annotations

import json
import os
import re
import sys
from functools import lru_cache

import regex
from pyspark.sql import SparkSession

# Unicode's White_Space characters; Python's own \s also takes the separators 0x1C to 0x1F.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def default_vocabulary() -> str:
    """Path of the vocabulary that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary file's bytes, on every executor."""
    with open(path or default_vocabulary(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: itself if it prints, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(hidden)) for b in range(256)]


# Below this code point lie the Latin letters; sets that hold no others match faster.
LATIN = 0x250
_beyond_latin = re.compile(f"[^\0-{chr(LATIN - 1)}]").search


# Letters and digits that the ``regex`` module knows, but not the tokenizers library: their Unicode versions differ.
NEWER = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
]


def _set(kind: str, limit: int) -> str:
    """Body of a regular expression set with all characters below ``limit`` of a Unicode property."""
    characters = list(map(chr, range(limit)))
    for first, last in NEWER:
        characters[first : last + 1] = " " * len(characters[first : last + 1])
    runs = regex.finditer(rf"\p{{{kind}}}+", "".join(characters))
    return "".join(f"\\U{run.start():08x}-\\U{run.end() - 1:08x}" for run in runs)


@lru_cache(maxsize=2)
def _word_pattern(limit: int) -> re.Pattern:
    letters, digits = _set("L", limit), _set("N", limit)
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def split_words(text: str) -> list[str]:
    """English contractions, then letters, digits or other signs with at most one blank before them, then white space."""
    return _word_pattern(sys.maxunicode + 1 if _beyond_latin(text) else LATIN).findall(text)


class Vocabulary:
    """Token ids, their bytes, and the merges in order of rank.

    ``merges`` maps a pair of ids to (rank, id of the merged token).  Only files
    without normaliser and with plain added tokens are taken.
    """

    def __init__(self, spec: bytes):
        file = json.loads(spec)
        model, cut = file["model"], file["pre_tokenizer"]
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in file["added_tokens"])
        if model["type"] != "BPE" or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or file["normalizer"] or not plain:
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.letters = byte_letters()
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        byte = {letter: b for b, letter in enumerate(self.letters)}
        self.bytes_of = {i: bytes(map(byte.__getitem__, token)) for token, i in self.ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens; those stand at the odd places."""
        return self._special.split(text) if any(token in text for token in self.special) else [text]
