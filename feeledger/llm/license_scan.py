"""Licence scans: lines and paragraphs that say under which licence a text is.

A licence template is compared with whole passages and with parts of them that
have its length, as sets of word pairs, by their Dice coefficient.  Parts are
placed where a pair of the template stands, so that this pair falls on its place.
Of notices that overlap, the most similar one counts.  At a coefficient of at
least ``t``, at least the share ``t / (2 - t)`` of the template's pairs is in the
text, so passages with too few pairs of any template are dropped first.  Licences of
one family differ in few words: version numbers and words such as "lesser" or
"noncommercial" (:data:`TELLING`) must be the same in both.  All steps are column
expressions within one pass.  A notice in a paragraph of several lines
can be reported with its line and with the paragraph.

Null and empty texts have no passages.  Repeated rows are reported each.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.common import documents as read_documents

THRESHOLD = 0.8

#: Words that tell a licence from others of its family.
TELLING = ["1", "2", "3", "4", "5", "affero", "lesser", "library", "documentation", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs", "clause"]

#: Licences by SPDX name, as a short notice calls them.
NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("GFDL-1.3", "GNU Free Documentation License, version 1.3"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("CDDL-1.0", "Common Development and Distribution License, version 1.0"),
    ("BSL-1.0", "Boost Software License, version 1.0"),
    ("EUPL-1.2", "European Union Public Licence, version 1.2"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("OFL-1.1", "SIL Open Font License, version 1.1"),
    ("ODbL-1.0", "Open Database License, version 1.0"),
]

#: Notices and opening or granting paragraphs with wording of their own.
NOTICES = [
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
            "above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
             "freely, subject to the following restrictions:"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: The grant of the GNU licences: SPDX name, what is licensed, licence and version.
GNU = [
    ("GPL-2.0", "program", "GNU General Public License", "2"), ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"), ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "program", "GNU Lesser General Public License", "3"),
]

#: Creative Commons licences: the short and the long form of their terms.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]


def known_notices() -> list[tuple[str, str]]:
    """All notices with the SPDX name of their licence."""
    named = [(spdx, f"{opening} the {name}.") for spdx, name in NAMES for opening in ("Released under", "This work is licensed under")]
    grants = [(spdx, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
                     f"Foundation, either version {version} of the License, or (at your option) any later version.") for spdx, what, name, version in GNU]
    commons = [(f"CC-{terms}-{version}", text) for terms, name in CREATIVE_COMMONS for version in ("3.0", "4.0") for text in (
        f"Licensed under CC {terms} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License.")]
    return NOTICES + named + grants + commons


def words(text: Column) -> Column:
    """Letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def template_pairs(text: str) -> list[str]:
    found = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(found, found[1:])]


def telling(pairs: list[str]) -> list[str]:
    """The telling words of a template, in alphabetical order."""
    return sorted(set(" ".join(pairs).split()) & set(TELLING))


def word_pairs(found: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    rest = F.greatest(F.size(found) - 1, F.lit(0))
    return F.zip_with(F.slice(found, F.lit(1), rest), F.slice(found, F.lit(2), rest), lambda a, b: F.concat(a, F.lit(" "), b))


def passages(text: Column) -> Column:
    """All lines, and the paragraphs that run over several lines, so that a
    notice is found whether or not it is wrapped."""
    return F.concat(F.split(text, "\n"), F.filter(F.split(text, r"\n\s*\n"), lambda part: part.contains("\n")))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Each notice in each passage: ``doc_id``, the most similar licence (of
    equals the last by name), the coefficient and the passage that holds it."""
    share = threshold / (2 - threshold)
    orders = [(name, template_pairs(text)) for name, text in templates or known_notices()]
    every = sorted({pair for _, order in orders for pair in order})
    fewest = min(len(set(order)) for _, order in orders) * share
    known = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(len(set(order))).alias("size"), F.array(*map(F.lit, order)).alias("pairs"),
                               F.lit(" ".join(telling(order))).alias("telling")) for name, order in orders))

    # explode makes a column that is computed once
    once = lambda column: F.explode(F.array(column))
    cut = docs.select("doc_id", F.explode(passages(F.col("text"))).alias("passage"))
    paired = cut.select("doc_id", "passage", once(words(F.col("passage"))).alias("words")).where(F.size("words") > fewest).select(
        "doc_id", "passage", "words", once(word_pairs(F.col("words"))).alias("pairs"))
    hits = F.filter(F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda hit: hit["pair"].isin(every))
    likely = paired.select("*", once(hits).alias("hits")).where(F.size("hits") >= fewest)

    def compared(template: Column, start: Column, length: Column) -> Column:
        shared = F.size(F.array_intersect(F.slice("pairs", start + 1, length), template["pairs"]))
        size = F.size(F.array_distinct(F.slice("pairs", start + 1, length)))
        told = F.array_join(F.array_sort(F.array_intersect(F.slice("words", start + 1, length + 1), F.lit(TELLING))), " ")
        return F.struct(F.when(told == template["telling"], 2.0 * shared / (size + template["size"])).alias("dice"), template["name"].alias("license"), start.alias("start"), (start + length).alias("end"))

    placed = F.flatten(F.transform("hits", lambda hit: F.transform(
        F.filter(known, lambda t: F.array_contains(t["pairs"], hit["pair"])),
        lambda t: compared(t, F.greatest(hit["at"] + 1 - F.array_position(t["pairs"], hit["pair"]).cast("int"), F.lit(0)), F.size(t["pairs"])))))
    whole = F.transform(F.filter(known, lambda t: F.size("pairs") * share <= F.size(t["pairs"])), lambda t: compared(t, F.lit(0), F.size("pairs")))
    close = F.array_distinct(F.filter(F.concat(placed, whole), lambda found: found["dice"] >= threshold))
    found = likely.select("doc_id", "passage", once(close).alias("close")).where(F.size("close") > 0)
    best = F.filter("close", lambda one: ~F.exists("close", lambda other: (other > one) & (other["start"] < one["end"]) & (one["start"] < other["end"])))
    return found.select("doc_id", "passage", F.explode(best).alias("best")).select("doc_id", "best.license", "best.dice", "passage")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the corpus."""
    return scan_licenses(read_documents(spark, tables_dir))
