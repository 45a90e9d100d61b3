"""Finding license texts in documents.

License templates are sets of ``SHINGLE`` consecutive words. A document is covered by
overlapping windows of several lengths, so that every passage as long as a template lies
whole within a window at most four times its length. Each shingle of a window goes to one of ``BINS``
bins by its hash, which keeps its smallest value; a template is a candidate for a window when
they agree in any bin that the template uses. A shingle of the template loses its bin to one
of the window's n others with a chance of n / 256 at most, so a template of three shingles
escapes a window of 16 words once in 4,000 times, and a longer one more rarely. The shingles
of window and candidate are then compared one by one.

Licenses of a family differ in a word or two. So a passage must also hold what tells the
template from each similar one of another name, and where a longer template goes on, as in
"version 3 or later", the passage is only the longer one's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import ALPHANUMERIC, find_words, text_blocks, windows

SHINGLE = 3
BINS = 128
STEP = 8  # shingles in half of the shortest window
CONTAINED = 0.8
SIMILAR = 0.5  # share of a template's shingles that a similar one has

# SPDX identifier and a text by which a work is put under that license.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    # The opening words are the same in both; in the shorter one, the disclaimer follows the second clause.
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. This software is provided by"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
for _name, _title, _versions in [
    ("GPL-2.0", "GNU General Public License", ["2", "2.0"]),
    ("GPL-3.0", "GNU General Public License", ["3", "3.0"]),
    ("LGPL-2.1", "GNU Lesser General Public License", ["2.1"]),
    ("LGPL-3.0", "GNU Lesser General Public License", ["3", "3.0"]),
    ("AGPL-3.0", "GNU Affero General Public License", ["3", "3.0"]),
]:
    _published = f"under the terms of the {_title} as published by the Free Software Foundation"
    TEMPLATES += [
        (_name, f"licensed under the {_title}, version {_versions[0]}"),
        (_name, f"{_published}, version {_versions[0]} of the License"),
        (f"{_name}-or-later", f"{_published}, either version {_versions[0]} of the License, or (at your option) any later version"),
    ]
    for _later in ("or later", "or any later version", "or (at your option) any later version"):
        TEMPLATES += [(f"{_name}-or-later", f"licensed under the {_title}, version {v} {_later}") for v in _versions]
for _short, _long in [
    ("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
    ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"),
]:
    TEMPLATES += [
        (f"CC-{_short}-4.0", f"Licensed under CC {_short} 4.0."),
        (f"CC-{_short}-4.0", f"This work is licensed under a Creative Commons Attribution{_long} 4.0 International License."),
    ]


def _shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_blocks(texts):
        text, _, hashes = windows(find_words(data, offsets, ALPHANUMERIC), SHINGLE)
        yield row, len(offsets) - 1, text, hashes


class Matcher:
    """The templates by shingles and by bins."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        runs: list[np.ndarray] = []
        for _, n, text, hashes in _shingles(pa.array([t for _, t in templates])):
            runs += [hashes[text == i] for i in range(n)]
        self.sets = [np.unique(r) for r in runs]
        self.last = [r[-1:] for r in runs]
        # For each template, what similar ones lack, and how longer ones go on after it.
        self.telling: list[list[np.ndarray]] = [[] for _ in runs]
        self.longer: list[list[np.ndarray]] = [[] for _ in runs]
        for t, own in enumerate(self.sets):
            for other, run in enumerate(runs):
                shared = np.isin(own, run)
                if self.names[other] == self.names[t] or not len(own) or shared.mean() < SIMILAR:
                    continue
                if not shared.all():
                    self.telling[t].append(own[~shared])
                elif len(rest := run[np.flatnonzero(run == self.last[t])[0] + 1:]):
                    self.longer[t].append(rest)
        self.spans = np.array([len(s) for s in self.sets])
        self.bins = np.full((len(templates), BINS), np.iinfo(np.uint64).max, dtype=np.uint64)
        for i, s in enumerate(self.sets):
            np.minimum.at(self.bins[i], s & np.uint64(BINS - 1), s)

    def share(self, t: int, hashes: np.ndarray, start: int, end: int, stop: int) -> float:
        """The largest share of template t in a passage about as long, from start to end; 0 if it is another's.

        The text ends at ``stop``.
        """
        best = 0.0
        length = self.spans[t] + max(SHINGLE, self.spans[t] // 2)
        for a in start + np.flatnonzero(np.isin(hashes[start:end], self.sets[t])):
            passage = hashes[a:min(a + length, stop)]
            share = float(np.isin(self.sets[t], passage).mean())
            if share < CONTAINED or share <= best or any(np.isin(x, passage).mean() < CONTAINED for x in self.telling[t]):
                continue
            after = a + 1 + np.flatnonzero(passage == self.last[t])[:1]
            if len(after) and any(np.array_equal(hashes[after[0]:min(after[0] + len(x), stop)], x) for x in self.longer[t]):
                continue
            best = share
            if best == 1:
                break
        return best

    def find(self, n: int, text: np.ndarray, hashes: np.ndarray) -> dict[tuple[int, str], float]:
        """(text, license) of every match, with the largest share of a template's shingles."""
        found: dict[tuple[int, str], float] = {}
        counts = np.bincount(text, minlength=n)
        steps = -(-counts // STEP)
        first_step = np.cumsum(steps) - steps
        first = np.cumsum(counts) - counts
        place = np.arange(len(text)) - first[text]
        none = np.iinfo(np.uint64).max
        level = np.full((int(steps.sum()), BINS), none, dtype=np.uint64)
        np.minimum.at(level.reshape(-1), (first_step[text] + place // STEP) * BINS + (hashes & np.uint64(BINS - 1)).astype(np.int64), hashes)
        of = np.repeat(np.arange(n), steps)
        start = first[of] + (np.arange(len(of)) - first_step[of]) * STEP
        half = STEP
        while True:
            # Templates that fit into half a window but not into half of the window before.
            sized = np.flatnonzero((self.spans <= half) & ((self.spans > half // 2) | (half == STEP)))
            # A window is a step and the one after it, if that belongs to the same text.
            window = level.copy()
            joined = np.flatnonzero(of[1:] == of[:-1])
            window[joined] = np.minimum(level[joined], level[joined + 1])
            for t in sized:
                used = np.flatnonzero(self.bins[t] != none)
                for w in np.flatnonzero((window[:, used] == self.bins[t, used]).any(axis=1)):
                    stop = first[of[w]] + counts[of[w]]
                    end = min(start[w] + 2 * half, stop)
                    if np.isin(self.sets[t], hashes[start[w]:end]).mean() >= CONTAINED and (share := self.share(t, hashes, start[w], end, stop)):
                        key = (int(of[w]), self.names[t])
                        found[key] = max(found.get(key, 0.0), share)
            if half >= self.spans.max():
                return found
            # Two steps make one of the next level.
            nth = np.arange(len(of)) - np.searchsorted(of, of)
            even = np.flatnonzero(nth % 2 == 0)
            level, of, start, half = window[even], of[even], start[even], 2 * half


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document: id, licenses (names, sorted) and coverage.

    ``coverage`` holds, for each license, the largest share of a template that one passage
    contains, ``CONTAINED`` at least. A document without license texts, or with a NULL or empty
    text, has two empty lists. Other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            for row, n, text, hashes in _shingles(batch["text"]):
                names: list[list[str]] = [[] for _ in range(n)]
                shares: list[list[float]] = [[] for _ in range(n)]
                for (i, name), share in sorted(matcher.find(n, text, hashes).items()):
                    names[i].append(name)
                    shares[i].append(share)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, n), pa.array(names, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))],
                    names=["id", "licenses", "coverage"],
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, licenses array<string>, coverage array<double>").withColumnRenamed("id", id_col)
