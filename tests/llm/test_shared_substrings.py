"""Shared byte runs against brute force, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from shoplake.llm.shared_substrings import anchored_runs, removal_digests, remove_shared_substrings, shared_windows

WINDOW = 70


def kept_by_hand(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    """Counts every window of every text."""
    raw = [(text or "").encode() for text in texts]
    times = Counter(text[at : at + WINDOW] for text in raw for at in range(len(text) - WINDOW + 1))
    out = []
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - WINDOW + 1):
            if times[text[at : at + WINDOW]] > 1:
                gone[at : at + WINDOW] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def test_removed_bytes_match_brute_force(spark):
    draw = random.Random(1)
    prose = lambda size: "".join(draw.choices("abcdefgh é\n\x00", k=size))
    shared = [prose(draw.randrange(60, 400)) for _ in range(12)]
    texts = ["".join(draw.choice([prose(draw.randrange(150)), draw.choice(shared)]) for _ in range(draw.randrange(7))) for _ in range(150)]
    texts += texts[:20] + [None, "", "x", "a" * 900, "b" * 71, "b" * 70, "ab" * 300, "abc" * 100 + "d", shared[0][:65]]
    base = prose(300)
    texts += [base[:k] + "#" + base[k + 1 :] for k in range(0, 300, 7)]  # near copies
    rows = [(i, text, 7, "y") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, anchors string").repartition(4)
    expected = dict(enumerate(kept_by_hand(texts)))
    for many in (10_000, 1):  # anchors taken alone, and with the text beside them
        got = removal_digests(remove_shared_substrings(documents, WINDOW, many)).collect()
        assert {row[0]: tuple(row[1:]) for row in got} == expected and len(got) == len(texts)


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(2).choices("abcdef", k=300))
    documents = spark.createDataFrame([(None, text), (None, text), (1, text + "x"), (1, "short"), (1, None)], "doc_id long, text string")
    got = remove_shared_substrings(documents, WINDOW).collect()
    assert sorted((row.doc_id or 0, bytes(row.kept)) for row in got) == [(0, b""), (0, b""), (1, b""), (1, b"short"), (1, b"x")]
    assert remove_shared_substrings(documents.limit(0), WINDOW).count() == 0


def test_long_texts_are_taken_in_steps():
    text = np.random.default_rng(3).integers(97, 123, 1_300_000).astype(np.uint8).tobytes()
    runs = anchored_runs([b"short", text, text[:100]], WINDOW)
    covered = np.zeros(len(text) - WINDOW + 1, int)
    for start, windows in zip(runs.start[runs.text == 1], runs.windows[runs.text == 1]):
        covered[start : start + windows] += 1
    assert (covered == 1).all() and (runs.place >= runs.start).all() and runs.windows[runs.text == 2].sum() == 31


def test_windows_of_aligned_pieces():
    draw = random.Random(4)
    pieces, ahead = [], []
    for _ in range(300):
        before, behind = draw.randrange(12), draw.randrange(12)
        pieces.append(bytes(draw.choices(b"ab", k=before)) + b"anchor" + bytes(draw.choices(b"ab", k=behind)))
        ahead.append(before)
    pieces, ahead = zip(*dict(zip(pieces, ahead)).items())
    long = [i for i, piece in enumerate(pieces) if len(piece) >= 12]
    pieces, ahead = [pieces[i] for i in long], [ahead[i] for i in long]
    times = Counter((piece[at : at + 12], at - before) for piece, before in zip(pieces, ahead) for at in range(len(piece) - 11))
    shared = shared_windows(pieces, ahead, 12)
    for piece, before, row in zip(pieces, ahead, shared):
        assert row.tolist() == [at + 12 <= len(piece) and times[piece[at : at + 12], at - before] > 1 for at in range(len(row))]
