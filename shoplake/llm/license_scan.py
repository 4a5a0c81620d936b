"""Licence recognition by sentences and rules.

A text is cut into sentences; each normalised sentence that belongs to a known licence text becomes an
identifier, as does each licence that a short notice names; and ordered rules name a licence for each sequence of identifiers.  Rules are tried from the
longest to the shortest, and a match uses its identifiers up, so a full text is not also reported as the
shorter notice it contains.  Everything runs as built-in expressions, row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Identifier -> sentence of a licence text or notice, normalised: lower case, words of letters and digits, one blank between.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-comply": "you may not use this file except in compliance with the license",
    "gnu-free": "this program is free software",
    "gnu-free-library": "this library is free software",
    "gnu-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gnu-hope-library": "this library is distributed in the hope that it will be useful but without any warranty",
    "gnu-implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "reserved": "all rights reserved",
}

# Wordings with a gap for names, or of older texts -> the known sentence's own words.
VARIANTS = {
    "^neither the names? of .+ nor the names of (?:its|their|any|other) contributors may be used": "neither the name of the copyright holder nor the names of its contributors may be used",
    "^the names? of .+ may not be used to endorse or promote products derived from this software without specific prior written permission$": SENTENCES["bsd-names"],
    "^permission to use copy modify and distribute this software for any purpose with or without fee": "permission to use copy modify and or distribute this software for any purpose with or without fee",
}

# Licence -> sequences of sentence identifiers that state it, each in the order of the licence text.
RULES = {
    "MIT": [["mit-grant", "mit-notice"], ["mit-grant"]],
    "ISC": [["isc-grant"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD": [["bsd-grant"]],
    "Apache-2.0": [["under-Apache-2.0", "apache-comply"]],
    "MPL-2.0": [["mpl2-header"]],
    "Unlicense": [["unlicense"]],
    "Zlib": [["zlib-grant"]],
    "BSL-1.0": [["boost-grant"]],
    "all-rights-reserved": [["reserved"]],
}

# The GNU licences' notice for source files.  Some files have a comma before "either", others a semicolon, which ends a sentence.
for _short, _long, _version in (
    ("GPL", "general", "2.0"), ("GPL", "general", "3.0"), ("LGPL", "lesser general", "2.1"), ("LGPL", "lesser general", "3.0"),
    ("AGPL", "affero general", "3.0"),
):
    _terms, _later = f"{_short.lower()}-terms", f"gnu{_version}-later"
    SENTENCES[_terms] = (
        f"you can redistribute it and or modify it under the terms of the gnu {_long} public license as published by the free software foundation"
    )
    SENTENCES[_later] = f"either version {_version.removesuffix('.0').replace('.', ' ')} of the license or at your option any later version"
    SENTENCES[_terms + _version] = f"{SENTENCES[_terms]} {SENTENCES[_later]}"
    _joined = []  # with a comma after "free software"
    for _kind in ("program", "library"):
        for _rest, _more in ((_terms, [_later]), (_terms + _version, [])):
            SENTENCES[f"{_rest}-{_kind}"] = f"this {_kind} is free software {SENTENCES[_rest]}"
            _joined.append([f"{_rest}-{_kind}", *_more])
    RULES[f"{_short}-{_version}-or-later"] = [
        [*free, *grant, *hope]
        for grant in ([_terms, _later], [_terms + _version], *_joined)
        for free in (["gnu-free"], ["gnu-free-library"], [])
        for hope in (["gnu-hope", "gnu-implied"], ["gnu-hope-library", "gnu-implied"], [])
    ]

# Name of a licence in a short notice, without NOISE -> licence.
NAMES = {
    "mit": "MIT", "expat": "MIT", "isc": "ISC", "bsd": "BSD", "unlicense": "Unlicense",
    "bsd 3 clause": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause",
    "bsd 2 clause": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause",
    "apache 2": "Apache-2.0", "apache software 2": "Apache-2.0", "mozilla 2": "MPL-2.0", "mpl 2": "MPL-2.0",
    "zlib": "Zlib", "boost software 1": "BSL-1.0", "boost 1": "BSL-1.0", "bsl 1": "BSL-1.0",
    "eclipse 1": "EPL-1.0", "epl 1": "EPL-1.0", "eclipse 2": "EPL-2.0", "epl 2": "EPL-2.0",
    "european union 1 2": "EUPL-1.2", "eupl 1 2": "EUPL-1.2",
    "cc0": "CC0-1.0", "cc0 1": "CC0-1.0", "creative commons zero 1": "CC0-1.0", "creative commons cc0 1": "CC0-1.0",
}
for _short, _long, _versions in (("GPL", "general", "2.0 3.0"), ("LGPL", "lesser general", "2.1 3.0"), ("AGPL", "affero general", "3.0")):
    for _version in _versions.split():
        _number = _version.removesuffix(".0").replace(".", " ")
        for _name in (_short.lower(), _long, f"{_long} {_short.lower()}"):
            NAMES[f"{_name} {_number}"] = NAMES[f"{_name} {_number} only"] = f"{_short}-{_version}-only"
            NAMES[f"{_name} {_number} or later"] = f"{_short}-{_version}-or-later"
for _parts in ("", "SA", "NC", "ND", "NC SA", "NC ND"):
    _short = " ".join(["by", *_parts.lower().split()])
    _long = "attribution" + "".join({"SA": " sharealike", "NC": " noncommercial", "ND": " noderivatives"}[x] for x in _parts.split())
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _number = _version.removesuffix(".0").replace(".", " ")
        for _name in (f"cc {_short} {_number}", f"creative commons {_short} {_number}", f"creative commons {_long} {_number}",
                      f"creative commons {_long} {_number} cc {_short} {_number}"):
            NAMES[_name] = "-".join(["CC-BY", *_parts.split(), _version])
for _licence in dict.fromkeys(NAMES.values()):
    RULES.setdefault(_licence, []).append([f"under-{_licence}"])

# A short notice: what is licensed, if it says so, and the words before the licence's name.
_SUBJECT = (
    "(?:this|the|all|our) (?:[a-z]+ )?(?:projects?|works?|software|files?|programs?|library|packages?|code|repository|modules?|documents?|"
    "documentation|contents?|materials?|data|datasets?|texts?|articles?|site|website|pages?|images?|tools?|plugin|app|application)"
    "(?: and the accompanying materials)?(?: (?:in|on|of) this [a-z]+)? (?:is|are)"
)
_UNDER = "(?:licensed|released|distributed|published|available|made available) under"
NOTICE = f"^(?:{_SUBJECT} )?{_UNDER} (?:either )?(?:the )?(?:terms (?:and conditions )?of )?"
# Where the licence's name ends, and where a second one begins.
NOTICE_END = " (?:with|see|for details|the license$|which|that|as published by) ?.*"
NEXT_NAME = " (?:and|or)(?: or)? (?!(?:at your option )?(?:any )?(?:later|newer))"
# Words of a name that do not tell licences apart; "version 2.0", "v2" and "2" are the same.
NOISE = r"\b(?:the|an?|licen[sc]es?|gnu|public|international|unported|version|any|at your option|v(?=[0-9 ]))\b|(?<=[a-z])v(?=\d)|\bv(?=\d)|(?<=\d) 0\b"
# Lines that name a licence by a tag are read as notices of their own.
TAGS = r"(?:spdx-license-identifier|(?m:^)[^a-z0-9\n]*licen[sc]e):[ \t]*+(?!permission|redistribution|this )([^\n]+)"

# Every known sentence holds one of these; other texts need not be cut up.
CUE = (
    "licen[sc]e|permission|permitted|redistribut|warranty|free software|public domain|copyright|rights reserved"
    r"|(?:released|distributed|published|available)\s+under"
)
# Marks that begin each line of a comment: those of line comments, and the stars of a block comment, which are no list marks.
LINE_MARKS = r"(?m)^[ \t]*+(?:;+|!+|%+|#+|//+|dnl|rem)(?=\s)[ \t]*+"
BLOCK_MARKS = r"((?m:^)[ \t]*+/\*(?![^\n]*\*/)|(?!\A)\G)([^\n]*+\n)[ \t]*+\*(?!/)[ \t]*+"
# A sentence ends at its closing sign, at an empty line or list mark, and before the words that open a short notice.
BREAK = (
    r"(?<=[.!?;:])(?<!\b(?:v|inc|ltd|corp|co)\.)[\s\"')*#/>-]+|\n[\s*#/>-]*\n|\n\s*(?:[0-9a-uw-z][.)]|[*-])\s+"
    r"|(?<!\s)(?<!\b(?:is|are|be|not|made))\s+(?=" + _UNDER.replace(" ", r"\s+") + r"\s)"
    r"|\s+(?=" + f"{_SUBJECT} {_UNDER}".replace(" ", r"\s+") + r"\s|all rights reserved)"
)


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))


def _named(sentence: Column) -> Column:
    """Identifiers of the licences that a short notice names."""
    names = F.create_map(*(F.lit(x) for name, licence in NAMES.items() for x in (name, f"under-{licence}")))
    listed = F.split(F.regexp_replace(sentence, NOTICE, ""), NEXT_NAME)
    return F.transform(listed, lambda name: names[_normalised(F.regexp_replace(F.regexp_replace(name, NOTICE_END, ""), NOISE, " "))])


def scan_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES) -> DataFrame:
    """The licences that each document's text states; one row per row.

    Returns doc_id, sentence_ids (known sentences in text order), licenses (distinct
    names, sorted) and n_unmatched, the known sentences that no rule used.  A NULL or
    empty text states none.  Other columns are not read.
    """
    lookup = F.create_map(*(F.lit(x) for name, sentence in sentences.items() for x in (sentence, name)))
    ordered = sorted(((ids, name) for name, all_ids in rules.items() for ids in all_ids), key=lambda rule: -len(rule[0]))
    rule_list = F.array(*(F.struct(F.lit("".join(f"<{i}>" for i in ids)).alias("ids"), F.lit(name).alias("name")) for ids, name in ordered))
    text = F.lower("text")
    plain = F.regexp_replace(F.regexp_replace(text, BLOCK_MARKS, "$1$2"), LINE_MARKS, "")
    later = F.regexp_replace(plain, r"(?<=gpl-)([0-9.]+)\+", "$1-or-later")
    cut = F.transform(F.split(F.regexp_replace(later, TAGS, "\n\nlicensed under $1\n\n"), BREAK), _normalised)
    usual = F.transform(cut, lambda s: F.when(s.rlike("^(?:neither|the names?|permission) "), reduce(
        lambda text, variant: F.regexp_replace(text, *variant), VARIANTS.items(), s
    )).otherwise(s))
    named = F.transform(usual, lambda s: F.when(s.rlike(NOTICE), _named(s)).otherwise(F.array(lookup[s])))
    known = F.filter(F.flatten(named), lambda name: name.isNotNull())
    found = documents.select(
        "doc_id", F.when(text.rlike(CUE), known).otherwise(F.array().cast("array<string>")).alias("sentence_ids")
    )
    state = F.struct(
        F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("rest"),
        F.array().cast("array<string>").alias("names"),
    )

    def step(so_far: Column, rule: Column) -> Column:
        # "|" marks where a match stood, so that what it parted does not join up
        rest = F.replace(so_far["rest"], rule["ids"], F.lit("|")).alias("rest")
        names = F.array_append(so_far["names"], rule["name"]).alias("names")
        return F.when(F.contains(so_far["rest"], rule["ids"]), F.struct(rest, names)).otherwise(so_far)

    matched = found.withColumn("_matched", F.when(F.size("sentence_ids") > 0, F.aggregate(rule_list, state, step)).otherwise(state))
    return matched.select(
        "doc_id", "sentence_ids",
        F.array_sort(F.array_distinct("_matched.names")).alias("licenses"),
        F.regexp_count("_matched.rest", F.lit("<")).cast("long").alias("n_unmatched"),
    )


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
