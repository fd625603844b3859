"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in the text and once in the template are sure anchors. The longest run of anchors that keeps its
order in both is taken, and the gaps between anchors are aligned in the same way, where more words are unique. The share of
the template that is aligned at the end is its coverage.
"""

from __future__ import annotations

import math
import pkgutil
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierstat.llm.common import as_bytes, map_batches, read_table, words

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
_MIT_REST = (
    ", and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
    "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)


def _gnu(kind: str, version: str) -> list[str]:
    """Notices of one of the GNU licences: one sentence, and the header of source files for this version only or later ones."""
    name = f"GNU {kind}General Public License"
    head = f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
    return [
        f"licensed under the {name}, version {version}.", f"licensed under the {name} v{version}.",
        f"under the terms of the {name}, version {version}.",
        f"{head}, either version {version} of the License, or (at your option) any later version.", f"{head}, version {version}.",
    ]


def _creative_commons(kind: str, name: str) -> list[str]:
    return [f"Licensed under CC {kind} 4.0.", f"licensed under a Creative Commons {name} 4.0 International License."]


#: Wordings by which texts name or contain their licence. Versions are part of a notice.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", _APACHE_HEADER],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License.",
        "Available under the MIT License.", _MIT_GRANT, _MIT_GRANT + _MIT_REST,
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *_gnu("", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", *_gnu("", "2")],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", *_gnu("Lesser ", "3")],
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.", _MPL_HEADER,
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.", "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + _BSD_NAMES,
    ],
    "ISC": ["Licensed under the ISC License.", _ISC],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
for _name in TEMPLATES:
    TEMPLATES[_name].append(f"SPDX-License-Identifier: {_name}")
for _name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    TEMPLATES[_name] += [f"SPDX-License-Identifier: {_name}-only", f"SPDX-License-Identifier: {_name}-or-later"]
for _name in ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"):
    TEMPLATES[_name].append(pkgutil.get_data("hierstat.llm", f"notices/{_name}.txt").decode())
#: Least share of a template's words that must be aligned.
COVERAGE = 0.85
#: Notices of fewer words than this name one version: their numbers must all be aligned.
FULL_TEXT = 150
#: Rare words through which a full text is aligned: one that the notice really holds is enough.
SEEDS = 12
#: With insertions, a notice may reach over so many times the words of its template, and a few more.
REACH, SPARE = 3, 8


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence that increases in both numbers; the pairs come sorted by the first."""
    tails: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, y) in enumerate(pairs):
        at = bisect_left(tails, y)
        before[k] = last[at - 1] if at else -1
        tails[at:], last[at:] = [y, *tails[at + 1 :]], [k, *last[at + 1 :]]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Aligned positions (in the text, in the template), increasing in both."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:  # equal ends need no anchor
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: k for k, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = longest_increasing([(k, place[w]) for k, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        if anchors:
            out += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(ends, ends[1:])]
    return sorted(out)


class Template:
    """One wording of a notice."""

    def __init__(self, name: str, text: str):
        self.name = name
        self.words = words(text.encode())
        self.least = math.ceil(COVERAGE * len(self.words))
        self.counts = counts = Counter(self.words)
        self.distinct = frozenset(counts)
        self.place = {w: k for k, w in enumerate(self.words) if counts[w] == 1}
        self.numbers = {k for k, w in enumerate(self.words) if any(48 <= c <= 57 for c in w)} if len(self.words) < FULL_TEXT else set()

    def may_be_in(self, found: set[bytes]) -> bool:
        """False if too many words of the template are missing for any alignment to cover it."""
        missing, most = self.distinct - found, len(self.words) - self.least
        return len(missing) <= most and sum(self.counts[w] for w in missing) <= most

    def around(self, text: list[bytes], k: int, low: int, high: int) -> list[tuple[int, int]]:
        """Alignment through the word at ``k``, which is unique in the template, within the text from ``low`` to ``high``."""
        at, size = self.place[text[k]], len(self.words)
        best: list[tuple[int, int]] = []
        for reach, spare in ((1, 2), (REACH, SPARE)):
            first, last = max(low, k - reach * at - spare), min(high, k + reach * (size - at) + spare)
            if not self.may_be_in({*text[first:last]}):
                continue
            before = [(first + a, b) for a, b in align(text[first:k], self.words[:at])]
            after = [(k + 1 + a, at + 1 + b) for a, b in align(text[k + 1 : last], self.words[at + 1 :])]
            best = max(best, [*before, (k, at), *after], key=len)
            if len(best) == size:
                break
        return best if len(best) >= self.least and self.numbers <= {b for _, b in best} else []

    def find(self, text: list[bytes], places: dict[bytes, list[int]]) -> list[tuple[int, int, int]]:
        """Number of aligned words, first and last word of each notice in this wording.

        A short notice lacks so few words that one of the rarest, taken in a number one above that, must be in it. Full texts
        have hundreds of words that occur once; they are aligned through ``SEEDS`` of those that the text has.
        """
        found: list[tuple[int, int, int]] = []
        rarest = sorted(self.place, key=lambda w: len(places.get(w, ())))[: len(self.words) - self.least + 1]
        if len(self.words) >= FULL_TEXT:
            rarest = sorted((w for w in self.place if w in places), key=lambda w: len(places[w]))[:SEEDS]
        for word in rarest:
            here = places.get(word, [])
            for before, k, after in zip([-1, *here], here, [*here[1:], len(text)]):
                if any(first <= k <= last for _, first, last in found):
                    continue
                if aligned := self.around(text, k, before + 1, after):
                    found.append((len(aligned), aligned[0][0], aligned[-1][0]))
        return found


class Templates:
    """All wordings of the known licences."""

    def __init__(self, templates: dict[str, list[str]]):
        self.all = [Template(name, text) for name, texts in templates.items() for text in texts]

    def scan(self, text: list[bytes]) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first and last word of each notice; of notices that overlap the one with most aligned words stays."""
        present = set(text)
        likely = [t for t in self.all if t.least <= len(text) and t.may_be_in(present)]
        if not likely:
            return []
        places: dict[bytes, list[int]] = defaultdict(list)
        for k, word in enumerate(text):
            places[word].append(k)
        found = [(-n, -n / len(t.words), last - first, first, last, t.name) for t in likely for n, first, last in t.find(text, places)]
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, _, first, last, name in sorted(found):
            if all(last < other[2] or first > other[3] for other in kept):
                kept.append((name, -coverage, first, last))
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``notices``, an array of ``license, coverage, first, last`` in text order.

    Positions count words. Null texts, and texts without a notice, have an empty array; repeated notices are listed each.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "first", "last"), x)) for x in known.scan(words(t))] for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "notices"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, notices array<struct<license string, coverage double, first long, last long>>"
    return map_batches(rows, run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.col("notices.license")))).alias("licenses"), F.array_max(F.col("notices.coverage")).alias("coverage"),
    )
