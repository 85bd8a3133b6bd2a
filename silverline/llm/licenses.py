"""Finding licence notices in documents, also when words were changed.

All word triples of the templates are in an inverted index. Documents that hold one are
candidates at that place, and an alignment within a narrow diagonal band counts the
template's words there, unless too few of them occur nearby.
"""

from __future__ import annotations

import collections
import functools
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import ALPHANUMERIC, run_hashes, word_hashes
from silverline.llm.tokens import slices

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
#: Notices as projects publish them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT (grant)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "ISC (grant)": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "MPL-2.0 (header)": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "BSD (reference)": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "BSD-2-Clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        f"endorse or promote products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."),
} | {
    f"{name} (header)": (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation; either version {version} of the License, or (at your "
        "option) any later version.")
    for name, work, kind, version in (
        ("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
        ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
        ("AGPL-3.0", "program", "Affero General", "3"))
}
RUN = 3


@functools.cache
def standard_templates() -> dict[str, str]:
    """The notices above and the full texts of common licences."""
    texts = {f"{x.name.removesuffix('.txt')} (text)": x.read_text("utf-8")
             for x in files("silverline.llm").joinpath("license_texts").iterdir() if x.name.endswith(".txt")}
    return NOTICES | dict(sorted(texts.items()))


def align(template: list[int], words: list[int], diagonal: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near a diagonal, with their first and last place + 1."""
    best: dict[int, tuple[int, int, int]] = {}
    top = (0, 0, 0)
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        left = (0, 0, 0)
        for j in range(max(0, i + diagonal - band), min(len(words), i + diagonal + band + 1)):
            here = max(left, best.get(j, (0, 0, 0)))
            if words[j] == word:
                n, start, _ = best.get(j - 1, (0, 0, 0))
                here = max(here, (n + 1, start if n else j, j + 1))
            row[j] = left = here
        best = row
        top = max(top, left)
    return top


def _within_band(template: np.ndarray, text: np.ndarray, start: int, slack: int) -> int:
    """How many template words occur near their diagonal: no alignment there has more."""
    seen = np.zeros(len(template), bool)
    for at in range(start - slack, start + slack + 1):
        a, b = max(0, -at), min(len(template), len(text) - at)
        if a < b:
            seen[a:b] |= template[a:b] == text[at + a:at + b]
    return int(seen.sum())


def _scan(templates: Mapping[str, str], min_coverage: float, band: int):
    names = list(templates)
    hashed, bounds = word_hashes(pa.array([templates[n] for n in names]), ALPHANUMERIC)
    words = [hashed[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    entries = sorted((run, t, at) for t, w in enumerate(words) for at, run in enumerate(run_hashes(w, RUN).tolist()))
    keys = np.array([e[0] for e in entries], np.uint64)

    def matches(text: np.ndarray, places: np.ndarray, runs: np.ndarray) -> list[tuple]:
        starts = collections.Counter()
        for place in places.tolist():
            for e in range(*np.searchsorted(keys, (runs[place], runs[place] + np.uint64(1))).tolist()):
                starts[entries[e][1], place - entries[e][2]] += 1
        known: dict[int, np.ndarray] = {}
        found: dict[int, list[tuple]] = {}
        tops: dict[int, list[tuple[int, int]]] = {}
        for (t, start), _ in starts.most_common():
            size = len(words[t])
            slack = min(band, size // 3)  # short notices may stand close together
            low, high = max(0, start - slack), min(len(text), start + size + slack)
            if high - low < min_coverage * size:
                continue
            if t not in known:
                known[t] = np.concatenate([[0], np.cumsum(np.isin(text, words[t]))])
            # The same place again, unless a slightly shifted band could hold more words.
            near = [n for at, n in tops.get(t, ()) if abs(start - at) < size - slack and (
                n == size or abs(start - at) > slack)]
            if near or known[t][high] - known[t][low] < min_coverage * size:
                continue
            least = max([min_coverage * size, *(n + 1 for at, n in tops.get(t, ()) if abs(start - at) <= slack)])
            if _within_band(words[t], text, start, slack) < least:
                continue
            n, a, b = align(words[t].tolist(), text[low:high].tolist(), start - low, slack)
            if n >= min_coverage * size:
                found.setdefault(t, []).append((a + low, b + low, n))
                tops.setdefault(t, []).append((start, n))
        best: list[tuple] = []
        # Of templates that match nearly the same words, the one that explains most of them counts.
        for n, _, a, b, t in sorted(((n, len(words[t]), a, b, t) for t, spans in found.items() for a, b, n in spans),
                                    key=lambda r: (-r[0], r[1], r[3] - r[2], r[2])):
            if not any(min(b, d) - max(a, c) > (0 if t == u else min_coverage * max(b - a, d - c)) for c, d, u, _ in best):
                best.append((a, b, t, n))
        return sorted(((names[t], len(words[t]), n, a, b) for a, b, t, n in best), key=lambda r: (r[3], r[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            text, ends = word_hashes(part.column("text"), ALPHANUMERIC)
            runs = run_hashes(text, RUN)
            hits = np.flatnonzero(np.isin(runs, keys))
            owner = np.searchsorted(ends, hits, side="right") - 1
            rows = []
            for doc in np.unique(owner).tolist():
                a, b = int(ends[doc]), int(ends[doc + 1])
                places = hits[owner == doc] - a
                rows += [(doc, *m) for m in matches(text[a:b], places[places <= b - a - RUN], runs[a:b])]
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["id", "license", "n_words", "n_matched", "start_word", "end_word"])

    return run


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, *, id_col: str = "doc_id",
                  text_col: str = "text", min_coverage: float = 0.8, band: int = 8) -> DataFrame:
    """Every place where at least ``min_coverage`` of a template's words stand in order.

    The templates are ``standard_templates()`` if none are given. A match must keep three
    neighbouring words. Of templates that match nearly the same words, only the one with
    the most of them is listed; a notice within a longer text is listed beside it.

    Returns ``id``, ``license``, ``n_words`` (of the template), ``n_matched``,
    ``coverage`` and the matched span, ``start_word`` to ``end_word`` (exclusive), counted
    in runs of letters and digits. Up to ``band`` words, and a third of the template's, may be
    inserted or missing. Null
    and empty texts match nothing; templates need three words. Documents are scanned
    where they are, without a shuffle.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_scan(standard_templates() if templates is None else templates, min_coverage, band), f"id {kind}, license string, n_words bigint, "
                            "n_matched bigint, start_word bigint, end_word bigint")
    return found.withColumn("coverage", F.col("n_matched") / F.col("n_words"))
