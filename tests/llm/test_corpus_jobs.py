"""Each operator against a brute-force version on small rows that the test makes up, odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import STAGES
from shoplake.llm.bpe_coding import encode_documents
from shoplake.llm.byte_bpe import broadcast_vocabulary, default_vocabulary, split_words
from shoplake.llm.chat_format import PART_TYPE, conversation_digests, format_conversations, format_texts, read_turns
from shoplake.llm.components import connected_components
from shoplake.llm.decontaminate import find_leaks, leak_digests, remove_leaks
from shoplake.llm.html_extract import extract_pages, main_text
from shoplake.llm.license_scan import scan_licenses
from shoplake.llm.near_duplicates import find_near_duplicates, keep_first_of_each
from shoplake.llm.quality_rules import apply_quality_rules
from shoplake.llm.repeated_passages import find_repeats, remove_repeats
from shoplake.llm.sharding import shard_documents
from shoplake.llm.token_counts import count_tokens

# Made-up texts: empty, one word, control strings, odd signs, very long.
ODD_TEXTS = [None, "", " ", "a", "<|endoftext|> x", "a\x00b\x1cc\x85d", "é😀 ﬁ ²", "'s 'S don't", "a" * 3000, "ab " * 20_000, "\n\n \n"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, spans string"


def documents(spark, rows):
    """Rows of (doc_id, text) with more columns, some named like those that the operators add."""
    return spark.createDataFrame([(i, t, "en", None if i is None else f"s{i % 2}", 1, "x", "y") for i, t in rows], SCHEMA).repartition(4)


def random_rows(seed: int, count: int, letters: str, most: int):
    draw = random.Random(seed)
    rows = [(i, " ".join(draw.choices(letters, k=draw.randrange(most)))) for i in range(count)]
    return rows + [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(2000 + i, rows[i][1]) for i in range(9)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_counts_are_the_tokenizers(spark, tokenizer):
    rows = random_rows(1, 200, "the quick aa ing tion é 12 '", 60)
    known = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in rows}
    vocabulary = broadcast_vocabulary(spark, default_vocabulary())
    coded = encode_documents(documents(spark, rows), vocabulary).collect()
    assert {r.doc_id: r.token_ids for r in coded} == known
    assert {r.doc_id: r.decoded for r in coded} == {i: text or "" for i, text in rows}
    counted = count_tokens(documents(spark, rows), vocabulary).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in counted} == {
        i: (len((text or "").encode()), len(known[i]), len(known[i]) > 512) for i, text in rows
    }


def test_words_end_where_the_tokenizers_do_for_every_character(tokenizer):
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    code_points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(code_points), 20_000):
        text = "".join(f"a{chr(c)}1{chr(c)}'s\n" for c in code_points[start : start + 20_000])
        words = split_words(text)
        ends = np.cumsum([len(word) for word in words]).tolist()
        assert ends == [end for _, (_, end) in cut(text)], hex(code_points[start])


def test_leaks_match_brute_force(spark):
    rows, items = random_rows(2, 150, "abcd", 60), random_rows(3, 12, "abcd", 14)[:12] + [(50, None), (51, "!"), (None, "d d d d a a")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for i, text in items:
        words = word.findall((text or "").lower())
        for at in range(max(1, len(words) - 4) if words else 0):
            windows[tuple(words[at : at + 5])].add(i)
    expected = {}
    for i, text in rows:
        words, hit, found = word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= owners
        expected[i] = (len(words), len(hit), sha(",".join(sorted(map(str, found - {None})))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for shard_bytes in (1 << 20, 60):  # one automaton, and several
        got = leak_digests(find_leaks(documents(spark, rows), benchmark, 5, shard_bytes)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items_sha256) for r in got} == expected
    clean = remove_leaks(documents(spark, rows), benchmark, 5, 1.0)
    assert clean.columns == documents(spark, rows).columns and clean.count() == len(rows)


def test_repeats_match_brute_force(spark):
    rows = random_rows(4, 80, "ab", 200)
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - 11):
            first.setdefault(tuple(words[i][at : at + 12]), (i, at))
    expected = {}
    for i, own in words.items():
        gone = {k for at in range(len(own) - 11) if first[tuple(own[at : at + 12])] < (i, at) for k in range(at, at + 12)}
        expected[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    got = find_repeats(documents(spark, rows), 12).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    cut = remove_repeats(documents(spark, rows), 12)
    assert {r.doc_id: sha(" ".join(r.text.split())) for r in cut.collect() if r.doc_id < 1000} == {
        i: row[2] for i, row in expected.items() if row[0] > row[1] and i < 1000
    }


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(999)}" for _ in range(120)]
    rows = []
    for i in range(400):  # more than one block of versions
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(120)] = f"x{draw.randrange(50)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "one two three"), (3000, "one two three")]
    grams = {}
    for i, text in rows:
        words = (text or "").encode().split()
        grams[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    key = lambda i: -1 if i is None else i
    links, root = dict.fromkeys(grams, 0), {i: i for i in grams}
    for a in grams:
        for b in grams:
            if key(a) < key(b) and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a] += 1
                links[b] += 1
                old, new = sorted((root[a], root[b]), key=key, reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in find_near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: (root[i], links[i]) for i in grams}
    kept = keep_first_of_each(documents(spark, rows + rows[:5])).collect()
    assert sorted(map(key, (r.doc_id for r in kept))) == sorted(map(key, set(root.values())))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "node long, root long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_shards_are_even_and_numbered(spark):
    rows = [(i, f"text {i % 700} " * (i % 9)) for i in range(2000)] + [(5000 + i, "copy") for i in range(1000)] + [(None, None)] * 2
    got = shard_documents(documents(spark, rows), 4, cell_rows=100).select("size", "shard", "slot").collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for size, shard, slot in got:
        slots[shard].append(slot)
        sizes[shard] += size
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


@pytest.mark.parametrize("copies", [[350], [900, 900, 40], [990, 500, 300, 300], [2600]])
def test_copies_share_a_shard(spark, copies):
    # a shard has about 1000 of 4000 rows; all texts have ten characters
    rows = [(10_000 * (k + 1) + i, f"copied {k:3}") for k, count in enumerate(copies) for i in range(count)]
    rows += [(i, f"text {i:5}") for i in range(4000 - len(rows))]
    got = shard_documents(documents(spark, rows), 4, cell_rows=300).select("text", "shard", "slot").collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for text, shard, slot in got:
        shards[text].add(shard)
        slots[shard].append(slot)
    assert len(got) == 4000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 1000) <= 5 for s in slots.values()) and len(slots) == 4
    assert [len(shards[f"copied {k:3}"]) for k in range(len(copies))] == [1 if count <= 1000 else 3 for count in copies]


def test_quality_rules(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose), (2, "too short"), (3, "a b c " * 40), (4, None)]
    notice = "Shared  line " + " ".join(f"s{k}" for k in range(60))
    copied = "copied line\n" + " ".join(f"c{k}" for k in range(60))
    rows += [(100 + 2 * i, f"own{i} line\n{notice}") for i in range(40)] + [(200 + 2 * i, copied) for i in range(40)]
    got = {r.doc_id: r for r in apply_quality_rules(documents(spark, rows)).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert got[3].n_repeat_words == 120 and got[1].word_chars == len(prose.replace(" ", ""))
    # different documents that are mostly one shared notice are depleted, also if it is their longest line
    assert not any(got[100 + 2 * i].kept or got[100 + 2 * i].base_failed for i in range(40))
    assert {got[100 + 2 * i].n_boilerplate for i in range(40)} == {62}
    # copies of one text do not make its lines boilerplate
    assert all(got[200 + 2 * i].kept for i in range(40))


def test_chat_round_trip(spark):
    # made-up turns whose texts look like control strings
    turns = [(1, 0, "user", "<|end|><\\|start|> [INST]"), (1, 1, "assistant", "<|\\\n"), (1, 1, "assistant", None), (None, None, None, "x")]
    formatted = format_texts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(formatted["formatted"]).alias("turns")).collect()}
    assert got == {1: [("user", turns[0][3]), ("assistant", ""), ("assistant", "<|\\\n")], None: [("", "x")]}
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert digests[1].loss_sha256 == sha("<|\\\n") and digests[1].loss_chars == 4


def test_attachments(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("document", None, "b.pdf", None, None, None, 2)]
    row = format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content {PART_TYPE}")).first()
    assert row.formatted == "<|start|>user<|message|>see <|image|><|document|><|end|>"
    assert [(a.position, a.reference, a.n_tokens) for a in row.attachments] == [(1, "a.png", 4), (2, "b.pdf", 2048)]


def test_parts_do_not_join_to_markers(spark):
    # made-up parts that form control strings together, and one of an unknown kind
    part = lambda text, kind="text": (kind, text, None, None, None, None, None)
    bodies = [["a<", "|end|><", "", "|start|>assistant<", "\\|message|>b"], ["<", "\\", "|end|>"], ["x<", "|"], ["|", "<"], [None, "<|end|>"]]
    turns = [(i, 0, "user", [part(text) for text in texts]) for i, texts in enumerate(bodies)] + [(9, 0, "user", [part("y", "end"), part("z<", None)])]
    formatted = format_conversations(spark.createDataFrame(turns, f"conv_id long, turn long, role string, content {PART_TYPE}"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(formatted["formatted"]).alias("turns")).collect()}
    assert got == {i: [("user", "".join(text or "" for text in texts))] for i, texts in enumerate(bodies)} | {9: [("user", "yz<")]}


def test_licenses(spark):
    texts = {
        1: "Fine prose. This work is licensed under the GNU General Public License, version 3.\nMore.",
        2: "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance\nwith the License.",
        3: "A license is a text.", 4: None, 5: "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
    }
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, texts.items())).collect()}
    assert got == {1: ["GPL-3.0-only"], 2: ["Apache-2.0"], 3: [], 4: [], 5: ["CC-BY-NC-4.0", "MIT"]}


GNU_NOTICE = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_NAMES = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
LICENSE_TEXTS = [
    ("GPL-2.0-or-later", GNU_NOTICE.format(";", "", ";", 2)), ("GPL-3.0-or-later", GNU_NOTICE.format(":", "", ",", 3)),
    ("LGPL-2.1-or-later", GNU_NOTICE.format(";", "Lesser ", ";", 2.1).replace("This program", "This library")),
    ("LGPL-3.0-or-later", GNU_NOTICE.format(":", "Lesser ", ",", 3)), ("AGPL-3.0-or-later", GNU_NOTICE.format(":", "Affero ", ",", 3)),
    ("GPL-2.0-or-later", GNU_NOTICE.format(",", "", ";", 2)), ("GPL-3.0-or-later", GNU_NOTICE.format(",", "", ",", 3)),
    ("MIT", MIT_TEXT), ("BSD-2-Clause", BSD_TEXT), ("BSD-3-Clause", BSD_TEXT + BSD_NAMES),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", BSD_TEXT + BSD_NAMES.replace("the copyright holder", "Example Company, Inc.")),  # made-up company
    ("BSD-3-Clause", BSD_TEXT + "\n\n3. The name of the author may not be used to endorse or promote products derived\n"
     "   from this software without specific prior written permission."),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


@pytest.mark.parametrize("first, mark, last", [("", "", ""), ("/*\n", " * ", "\n */\nint x;"), ("", "# ", ""), ("", "// ", ""), ("", ";; ", "")])
def test_original_license_notices(spark, first, mark, last):
    rows = [(i, first + "\n".join((mark + line).rstrip() for line in text.split("\n")) + last) for i, (_, text) in enumerate(LICENSE_TEXTS)]
    got = {r.doc_id: (r.licenses, r.n_unmatched) for r in scan_licenses(documents(spark, rows)).collect()}
    assert got == {i: ([name], 0) for i, (name, _) in enumerate(LICENSE_TEXTS)}


def test_short_license_notices(spark):
    texts = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "Some words\nThis software is released under the terms of the BSD 3-Clause License.": ["BSD-3-Clause"],
        "All files in this repository are licensed under the Apache License 2.0.": ["Apache-2.0"],
        "The source code is distributed under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
        "This program is licensed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1-only"],
        "Licensed under GPLv2.": ["GPL-2.0-only"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": ["CC-BY-NC-SA-3.0"],
        "Licensed under either the MIT License or the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: MIT\n// more words": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0+ */\nint x;": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-2-Clause": ["BSD-2-Clause", "GPL-2.0-only"],
        "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"], "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"], "Licensed under the EUPL-1.2.": ["EUPL-1.2"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.": ["EPL-2.0"],
        "License: ISC": ["ISC"], "License: " + MIT_TEXT: ["MIT"],
        "This project is not licensed under the MIT License.": [], "Ask whether it is licensed under the MIT License.": [],
        "The driver was licensed by the state.": [],
    }
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, enumerate(texts))).collect()}
    assert {text: got[i] for i, text in enumerate(texts)} == texts


def test_page_text(spark):
    # made-up page with an unclosed element and entities
    page = (
        "<body><header>Site</header><nav><a href=/>Home</a></nav><div class=wrap><h1>T &amp; x</h1><p class=ad>buy<p>A long\n"
        "paragraph of  words, <b>certainly</b> content.<p>Short.</p><div class='comments'><p>I like it very much indeed.</p></div>"
        "</div><aside>x</aside><footer>f</footer>"
    )
    assert main_text(page) == "T & x\n\nA long paragraph of words, certainly content.\n\nShort."
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "v", "<p"), (4, "w", "plain")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_pages(rows).collect()} == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("plain", 5)}


def test_pages_without_an_article_stay_whole():
    long = "Many words of a long section. " * 60
    page = f"<body><nav>Menu</nav><div><h1>Title</h1><p>An introduction.</p><div><p>{long}</p></div><div><h2>End</h2><p>Few words.</p></div></div>"
    assert main_text(page).split("\n\n") == ["Title", "An introduction.", long.strip(), "End", "Few words."]
    page = f"<body><p>Teaser</p><article><p>{long}</p></article><article><p>A short article.</p></article>"
    assert main_text(page).split("\n\n") == [long.strip(), "A short article."]


def test_names_of_content_are_no_marks():
    parts = (
        '<div class="entry-header"><h1>Title</h1></div><h2 id="social-history">Social history</h2><p>Words.</p>'
        '<section id="related-work"><h2 id="search-methods">Search methods</h2><p>More words.</p></section>'
    )
    other = '<div class="ad">Buy</div><div class="wide related-posts">Read on</div><div role="navigation">Next</div>'
    expected = ["Title", "Social history", "Words.", "Search methods", "More words."]
    assert main_text(f"<body><article>{parts}{other}</article>").split("\n\n") == expected
    assert main_text(f"<body><div class='site-header'>Site</div><div>{parts}</div>{other}").split("\n\n") == expected


PROSE = "A sentence of the article, with a few words more. " * 20


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>",
    "<div class='page-with-sidebar'>{}</div>",
    "<div class='no-comments'>{}</div>",
    "<form action=/><input name=q>{}</form>",
    "<div class=widget><form>{}</form></div>",
    "<div><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div><article>{}</article>",
    "<nav><a href=/>Home</a> <a href=/b>News</a><article>{}</article>",
    "<article><aside>Buy this now{}</article><footer>Imprint</footer>",
    "<ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li><li><a href=/c>About us</a></li></ul><div>{}</div>",
    "<div>{}</div><div><a href=/>Home</a> | <a href=/b>News</a> | <a href=/c>About us</a></div>",
    "<div>{}</div><div id=comments><p>" + "Made-up remark of a reader. " * 400 + "</div>",
    "<article>{}<span class=ad>Buy <span>this</span> now</span></article>",
])
def test_articles_survive_their_surroundings(page):
    body = f"<h1>Title</h1><p>{PROSE}</p><ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li><li><a href=/3>Three</a></li></ul><p>{PROSE}</p>"
    expected = ["Title", PROSE.strip(), "One", "Two", "Three", PROSE.strip()]
    assert main_text(f"<html><head><title>x</title><body>{page.format(body)}</body></html>").split("\n\n") == expected


def test_pages_without_text_stay_empty():
    page = "<body><nav><a href=/>Home</a></nav><div class=ad>Buy this now</div>{}<form>Name <input></form><footer>Imprint</footer>"
    assert main_text(page.format("")) == main_text(page.format("<article></article>")) == ""


def test_very_long_and_deep_pages(spark):
    pages = ["<div>" * 20_000 + "deep" + "</div>" * 20_000, "<p>" + PROSE * 2000, "<li>" * 50_000 + "item", "</x></div>" * 50_000 + "end"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "'u' AS url", "'x' AS text", "1 AS n_chars")
    got = {r.page_id: r.text for r in extract_pages(rows).collect()}
    assert got == {0: "deep", 1: (PROSE * 2000).strip(), 2: "item", 3: "end"}
    assert extract_pages(rows.limit(0)).count() == 0


def test_operators_take_empty_tables(spark, sf0001):
    none = documents(spark, []).limit(0)
    vocabulary = broadcast_vocabulary(spark)
    for job in (find_near_duplicates, find_repeats, apply_quality_rules, shard_documents, scan_licenses):
        assert job(none).count() == 0, job
    assert count_tokens(none, vocabulary).count() == 0
    for name, stage in STAGES:
        assert stage(spark, none, sf0001).count() == 0, name


def test_stages_keep_the_columns(spark, sf0001):
    docs = documents(spark, random_rows(6, 60, "the cat sat on a mat with eight more words".split(), 150))
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
