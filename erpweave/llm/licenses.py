"""Licence notices in documents, found by the Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence notices as they are commonly written, by SPDX identifier: short statements, the headers of
# source files, and the licence texts. Of headers and of texts over a page long, the part that tells
# one licence and version from the others is used, since they share the rest.
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
_GNU = [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_CREATIVE_COMMONS_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]


def _gnu_notices(license_id: str, name: str, version: str, date: str) -> list[tuple[str, str]]:
    title = f"GNU {name} Public License"
    return [
        (license_id, f"This work is licensed under the {title}, version {version}."),
        (license_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
                     f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
                     "option) any later version."),
        (license_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
                     f"version {version} as published by the Free Software Foundation."),
        (license_id, f"{title} Version {version}, {date}"),
    ]


def _creative_commons_notices(short: str, name: str, version: str, area: str) -> list[tuple[str, str]]:
    license_id, title = f"CC-{short}-{version}", f"Creative Commons {name} {version} {area}"
    notices = [f"Licensed under CC {short} {version}.", f"This work is licensed under a {title} License."]
    if version == "4.0":
        notices.append("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                       f"conditions of this {title} Public License (\"Public License\").")
    return [(license_id, notice) for notice in notices]


TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
            "in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_ADVERTISING} 4. {_BSD_NAMES}"),
    *[notice for family in _GNU for notice in _gnu_notices(*family)],
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License."),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC0-1.0", "CC0 1.0 Universal Creative Commons Corporation is not a law firm and does not provide legal services."),
    *[
        notice
        for version in _CREATIVE_COMMONS_VERSIONS
        for kind in _CREATIVE_COMMONS
        for notice in _creative_commons_notices(*kind, *version)
    ],
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
]


_words = re.compile(r"[^\W_]+")
_HITS = "array<struct<n:int,at:int,gram:string>>"


def word_pairs(text: str) -> list[str]:
    """The pairs of neighbouring words, in lower case and without punctuation."""
    words = _words.findall(text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


@dataclass
class Template:
    """A licence notice, and how much of it a passage must hold to reach a similarity.

    Dice is at most 2 * shared / (shared + pairs), which gives the least number of shared pairs. Of
    the ``telling`` pairs, the longest and so mostly the rarest, every such passage has at least one.
    """

    license_id: str
    pairs: list[str]
    telling: list[str]
    least: int
    longest: int

    @classmethod
    def of(cls, license_id: str, notice: str, similarity: float) -> Template:
        every = word_pairs(notice)
        pairs = list(dict.fromkeys(every))
        ratio = similarity / (2 - similarity)
        least = max(math.ceil(len(pairs) * ratio - 1e-9), 1)
        telling = sorted(pairs, key=lambda pair: (-len(pair), pair))[: len(pairs) - least + 1]
        return cls(license_id, pairs, telling, least, math.floor(len(every) / ratio + 1e-9))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def template_pairs(text: Column, templates: list[Template]) -> Column:
    """Where the text has word pairs of a template: their number among these, first word and pair."""
    known = sorted({pair for t in templates for pair in t.pairs})

    def found(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.lower(F.concat_ws(" ", a, b)))
        at = F.transform(pairs, lambda pair, at: F.when(pair.isin(known), F.struct(at.alias("at"), pair.alias("gram"))))
        return F.transform(F.filter(at, lambda x: x.isNotNull()), lambda x, n: F.struct(n.alias("n"), x["at"].alias("at"), x["gram"].alias("gram")))

    return with_value(F.split(text, r"[^\p{L}\p{N}]+"), found).cast(_HITS)


def template_runs(hits: Column, template: Column, similarity: float) -> Column:
    """The best run of words from each place where one like ``template`` can start.

    A run starts where a stretch of the template's pairs starts, as a longer part of such a stretch
    is never worse. Runs are rated by 2 * shared - similarity * (sizes), which is how far they exceed
    the threshold, so a long notice wins over a short one that it contains.
    """
    size = F.size(template["pairs"])

    def from_start(mine: Column, start: Column) -> Column:
        def ends(part: Column) -> Column:
            grams = F.transform(part, lambda hit: hit["gram"])
            first_seen = with_value(grams, lambda seen: F.filter(part, lambda hit, k: F.array_position(seen, hit["gram"]) == k + 1))

            def rated(hit: Column, k: Column) -> Column:
                shared = k + 1
                others = (hit["at"] - start["at"]) - (hit["n"] - start["n"])
                sizes = shared + others + size
                return F.struct(
                    (2 * shared - similarity * sizes).alias("excess"),
                    (2 * shared / sizes).alias("similarity"),
                    (-template["number"]).alias("order"),
                    start["at"].alias("first"),
                    # pairs that the run had before may follow without a gap
                    (hit["at"] + 1 + F.size(F.filter(part, lambda x: (x["n"] > hit["n"]) & (x["at"] - hit["at"] == x["n"] - hit["n"])))).alias("last"),
                    template["license_id"].alias("license_id"),
                )

            return F.array_max(F.transform(first_seen, rated))

        return with_value(F.slice(mine, start["n"] + 1, template["longest"]), ends)

    def runs(mine: Column) -> Column:
        def can_start(hit: Column, n: Column) -> Column:
            fresh = (n == 0) | (F.get(mine, n - 1)["at"] + 1 < hit["at"])
            return fresh & (F.get(mine, n + template["least"] - 1)["at"] - hit["at"] < template["longest"])

        return F.transform(F.filter(mine, can_start), lambda start: from_start(mine, start))

    of_template = F.filter(hits, lambda hit: F.array_contains(template["pairs"], hit["gram"]))
    numbered = F.transform(of_template, lambda hit, n: F.struct(n.alias("n"), hit["at"].alias("at"), hit["gram"].alias("gram")))
    return F.filter(with_value(numbered, runs), lambda run: run["similarity"] >= similarity)


def without_overlaps(runs: Column) -> Column:
    """The best runs of a text, none of which shares a word with a better one."""

    def add(kept: Column, run: Column) -> Column:
        meets = F.exists(kept, lambda other: (run["first"] <= other["last"]) & (other["first"] <= run["last"]))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(run)))

    return with_value(F.sort_array(runs, asc=False), lambda best: F.aggregate(best, F.slice(best, 1, 0), add))


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = 0.8) -> DataFrame:
    """Passages that match a licence template.

    A passage is any run of neighbouring words, in the middle of a line or across line breaks and
    comment signs. Of passages that overlap, the best one counts, and for equal templates the first
    listed. Returns ``doc_id``, ``kind`` (line, or paragraph if the notice is wrapped), ``passage``
    (the number of the line or paragraph where it starts, from 0), ``position`` (characters before
    it), ``license_id``, ``similarity`` and the ``notice`` as it stands. Texts without a notice, null
    and empty ones give no rows.
    """
    known = [Template.of(license_id, notice, similarity) for license_id, notice in templates]
    telling = sorted({pair for t in known for pair in t.telling})
    # one row with the fixed list of notices, some kilobytes
    table = documents.sparkSession.createDataFrame(
        [([(n, t.license_id, t.pairs, t.telling, t.least, t.longest) for n, t in enumerate(known)],)],
        "templates array<struct<number:int,license_id:string,pairs:array<string>,telling:array<string>,least:int,longest:int>>",
    )
    hits = with_value(
        template_pairs(F.col("text"), known),
        lambda found: F.when(F.exists(found, lambda hit: hit["gram"].isin(telling)), F.array(found)),
    )
    # exploding keeps the steps apart, so that none is worked out twice
    likely = documents.select("doc_id", "text", F.explode(hits).alias("hits")).crossJoin(F.broadcast(table))

    def all_runs(grams: Column) -> Column:
        possible = F.filter("templates", lambda t: F.arrays_overlap(t["telling"], grams))
        return F.flatten(F.transform(possible, lambda t: template_runs(F.col("hits"), t, similarity)))

    runs = with_value(F.transform("hits", lambda hit: hit["gram"]), all_runs)
    found = likely.select("doc_id", "text", F.explode(without_overlaps(runs)).alias("run"))
    # every word with what follows it up to the next one
    pieces = F.split("text", r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])")
    first, last = F.col("run.first"), F.col("run.last")

    def cut(words: Column) -> Column:
        ending = F.regexp_extract(words[last], r"^\S*", 0)
        notice = F.concat(F.array_join(F.slice(words, first + 1, last - first), ""), ending)
        return F.array(F.struct(F.array_join(F.slice(words, 1, first), "").alias("before"), notice.alias("notice")))

    placed = found.select("doc_id", "run", F.inline(with_value(pieces, cut)))
    wrapped = F.col("notice").contains("\n")
    passage = F.when(wrapped, F.size(F.split("before", r"\n\s*\n"))).otherwise(F.size(F.split("before", r"\n"))) - 1
    return placed.select(
        "doc_id",
        F.when(wrapped, "paragraph").otherwise("line").alias("kind"),
        passage.alias("passage"),
        F.length("before").alias("position"),
        "run.license_id",
        "run.similarity",
        "notice",
    )
