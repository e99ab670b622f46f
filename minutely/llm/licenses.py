"""Find license notices inside documents.

Every text is cut into overlapping windows of about a template's length. The
smallest values of several hashes over a window's 5-word shingles are compared
with the template's own; the number of hashes follows from the wanted chance of
at least one match. Around windows that match, the places that hold enough of the
template's shingles are then found exactly, wherever the windows begin. Short
notices, of which every word counts, have shorter shingles and a window at every
word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutely.llm import words

WIDTH = 5
#: Words in a shingle of a short notice.
SHORT_WIDTH = 3
CONTAINED_PERCENT = 80
#: Chance to retrieve a template that is there; the rest of the settings follow from it.
RECALL = 0.9999

_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ \t\n\x0b\x0c\r"))

#: Names of licenses as short notices state them.
_SHORT = {
    "MIT": ("the MIT License", "MIT License", "the MIT/X11 License", "the terms of the MIT License"),
    "Apache-2.0": ("the Apache License", "the Apache License version 2.0", "the Apache License 2.0", "Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 License"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "the GPL"),
    "GPL-2.0": ("the GNU General Public License version 2", "the GNU General Public License v2", "the GNU GPL v2", "the GNU GPLv2", "the GPLv2", "GPL v2", "GPL-2.0"),
    "GPL-3.0": ("the GNU General Public License version 3", "the GNU General Public License v3", "the GNU GPL v3", "the GNU GPLv3", "the GPLv3", "GPL v3", "GPL-3.0"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License version 2.0", "the MPL 2.0", "the MPL-2.0"),
    "BSD": ("the BSD License", "a BSD-style license", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "ISC": ("the ISC License",),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC-BY-NC-4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
_SPDX = (
    "MIT Apache-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only "
    "LGPL-3.0-or-later AGPL-3.0-only AGPL-3.0-or-later MPL-2.0 BSD-2-Clause BSD-3-Clause ISC CC0-1.0 Unlicense"
).split()

#: Common license notices, as their authors ask to state them.
_STATED = {
    "MIT (line)": "Released under the MIT License.",
    "Apache-2.0 (line)": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 (line)": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 (line)": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 (line)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
}


def _common_notices() -> dict[str, str | tuple[str, ...]]:
    """Every common license by its line, its header and its full text; a line has several wordings."""
    notices: dict[str, str | tuple[str, ...]] = {k: (v,) if k.endswith("(line)") else v for k, v in _STATED.items()}
    for name, titles in _SHORT.items():
        line = f"{name} (line)"
        stated = (_STATED[line],) if line in _STATED else ()
        notices[line] = stated + tuple(
            f"{verb} under {title}".strip() for title in titles for verb in ("licensed", "released", "distributed", "available", "")
        )
    for name in _SPDX:
        notices[f"{name} (SPDX)"] = (f"SPDX-License-Identifier: {name}",)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        notices[f"{path.stem} (full text)"] = path.read_text(encoding="utf-8")
    return notices


NOTICES = _common_notices()


class _Template(NamedTuple):
    name: str
    shingles: np.ndarray
    step: int
    blocks: int
    minima: np.ndarray


class _Wording(NamedTuple):
    """A short notice, with its smallest shingle hash and where in the notice that shingle begins."""

    name: str
    group: str
    hashes: np.ndarray
    width: int
    minimum: int
    place: int


def _hash(shingles: np.ndarray, number: int) -> np.ndarray:
    return words.mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (number + 1) & (1 << 64) - 1))


def hashes_needed(similarity: float, recall: float = RECALL) -> int:
    """How many one-row bands find a pair of this Jaccard similarity with the chance ``recall``."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def _bare_words(column: pa.Array) -> tuple[words.Words, np.ndarray]:
    """Words in lower case without punctuation at their ends, and each one's number in its text.

    What is only punctuation, such as the marks of a comment in source code, is no word here but is counted.
    """
    every = words.words(column, lower=True)
    data = every.data
    if not len(every.hashes):
        return every, np.zeros(0, np.int64)
    solid = ~_PUNCTUATION[data]
    # Curly quotes and dashes have three bytes, E2 80 and one more.
    solid[(np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))[:, None] + np.arange(3)).ravel()] = False
    inside = np.flatnonzero(solid)
    before = np.concatenate(([0], np.cumsum(solid)))
    full = np.flatnonzero(before[every.ends] > before[every.starts])
    starts, ends = inside[before[every.starts[full]]], inside[before[every.ends[full]] - 1] + 1
    first = np.searchsorted(full, every.first)
    number = full - np.repeat(every.first[:-1], np.diff(first))
    return words.Words(words.spans(data, starts, ends, lower=True), starts, ends, first, data), number


def _template(name: str, bare: words.Words, percent: int) -> _Template:
    found = np.unique(words.shingles(bare, WIDTH)[0])
    size = len(found)
    # Windows of ``blocks`` blocks begin at every block, so one of them holds any occurrence whole.
    step = max(1, size // 4)
    blocks = -(-(size + step - 1) // step)
    need = -(-size * percent // 100)
    least = need / (step * blocks + size - need)
    minima = np.array([_hash(found, k).min() for k in range(hashes_needed(least))])
    return _Template(name, found, step, blocks, minima)


def _scan(found: np.ndarray, text: np.ndarray, templates: list[_Template], percent: int) -> Iterator[tuple]:
    """(text, template, first and last shingle, shared shingles) of each occurrence."""
    begin = np.searchsorted(text, np.arange(text[-1] + 2))
    place = np.arange(len(found)) - begin[text]
    hits: dict[int, set[tuple[int, int]]] = {}
    grids = {t.step: np.flatnonzero(place % t.step == 0) for t in templates}
    for number in range(max(len(t.minima) for t in templates)):
        hashed = _hash(found, number)
        least = {}
        for index, t in enumerate(templates):
            if number >= len(t.minima):
                continue
            if t.step not in least:
                least[t.step] = np.minimum.reduceat(hashed, grids[t.step]) if t.step > 1 else hashed
            # A window has the template's minimum if one of its blocks has it and none goes below.
            low = least[t.step]
            for block in np.flatnonzero(low == t.minima[number]).tolist():
                for first in range(max(0, block - t.blocks + 1), block + 1):
                    if low[first : first + t.blocks].min() == t.minima[number]:
                        hits.setdefault(index, set()).add((int(grids[t.step][first]), int(text[grids[t.step][block]])))
    for index, windows in hits.items():
        t = templates[index]
        width = t.step * t.blocks
        need = -(-len(t.shingles) * percent // 100)
        reached = -1
        for start, owner in sorted(windows):
            # One window more on both sides, as the notice may reach over the border.
            low, end = max(start - width, int(begin[owner]), reached), min(start + 2 * width, int(begin[owner + 1]))
            while low < end:
                place = _place(found[low:end], t.shingles, need, width)
                if place is None:
                    break
                first, last, shared = place
                if low + last + 1 == end < begin[owner + 1]:
                    end = min(end + width, int(begin[owner + 1]))
                    continue
                yield owner, index, low + first - int(begin[owner]), low + last - int(begin[owner]), shared
                low = reached = low + last + 1


def _place(found: np.ndarray, shingles: np.ndarray, need: int, width: int) -> tuple[int, int, int] | None:
    """The first place, of at most ``width`` shingles, that holds ``need`` of a notice's: first, last, and how many.

    It goes on as long as it gains more new shingles than it repeats, so the next copy isn't drawn in.
    """
    places = np.flatnonzero(np.isin(found, shingles)).tolist()
    names = found[places].tolist()
    count: dict[int, int] = {}
    left, best, top, stop = 0, None, 0, len(found)
    for right, at in enumerate(places):
        if at >= stop:
            break
        count[names[right]] = count.get(names[right], 0) + 1
        while at - places[left] >= width:
            count[names[left]] -= 1
            if not count[names[left]]:
                del count[names[left]]
            left += 1
        score = 2 * len(count) - (right - left + 1)
        if len(count) >= need and (best is None or score > top):
            if best is None:
                stop = places[left] + 2 * width
            best, top = (left, right), score
    if best is None:
        return None
    left, right = best
    inside = names[left : right + 1]
    # A lone shingle before the notice that comes again inside is not part of it.
    while left < right and places[left + 1] - places[left] > 1 and names[left] in inside[1:]:
        left, inside = left + 1, inside[1:]
    return places[left], places[right], len(set(inside))


def _short_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashed shingles of ``width`` words, for each word that begins one; texts are not told apart."""
    joined = hashes
    for k in range(1, width):
        joined = words.mix(joined[:-1]) + hashes[k:]
    return _hash(joined, 0)


def _wording(name: str, group: str, hashes: np.ndarray) -> _Wording:
    width = min(SHORT_WIDTH, len(hashes))
    shingles = _short_shingles(hashes, width)
    return _Wording(name, group, hashes, width, int(shingles.min()), int(shingles.argmin()))


def _short_notices(counted: words.Words, wordings: list[_Wording]) -> Iterator[tuple]:
    """(text, notice, first and last word) of each wording that a text holds in full; the longest of those that overlap.

    Windows are as long as the wording and begin at every word, so the window
    that holds it has its shingles and no others. Their smallest hash is then
    the same, at the same place, and a single band finds every one. Windows that
    it finds are compared word by word.
    """
    found = []
    for width in sorted({w.width for w in wordings}):
        same_width = [w for w in wordings if w.width == width]
        hashed = _short_shingles(counted.hashes, width)
        known = np.zeros(1 << 16, bool)
        known[[w.minimum >> 48 for w in same_width]] = True
        hits = np.flatnonzero(known[hashed >> np.uint64(48)])
        places = {m: hits[hashed[hits] == np.uint64(m)] for m in {w.minimum for w in same_width}}
        for wording in same_width:
            size = len(wording.hashes)
            start = places[wording.minimum] - wording.place
            start = start[(start >= 0) & (start + size <= len(counted.hashes))]
            if not len(start):
                continue
            owner = np.searchsorted(counted.first, start, side="right") - 1
            start = start[start + size <= counted.first[owner + 1]]
            start = start[hashed[start[:, None] + np.arange(size - width + 1)].min(axis=1) == np.uint64(wording.minimum)]
            for j, word in enumerate(wording.hashes):
                start = start[counted.hashes[start + j] == word]
            found += [(wording.group, int(at), int(at) + size - 1, wording.name) for at in start]
    kept: list[tuple] = []
    for row in sorted(found, key=lambda r: (r[0], r[1], -r[2])):
        if not kept or kept[-1][0] != row[0] or row[1] > kept[-1][2]:
            kept.append(row)
        elif row[2] - row[1] > kept[-1][2] - kept[-1][1]:
            kept[-1] = row
    for _, first, last, name in kept:
        owner = int(np.searchsorted(counted.first, first, side="right")) - 1
        yield owner, name, first, last


def _best_fits(rows: list[tuple]) -> list[tuple]:
    """Where two notices differ in a few words and so share most of a place, keep the one of which more is there."""
    rows = sorted(rows, key=lambda r: (r[0], r[2], r[3]))
    worse = set()
    for i, (owner, _, first, last, share) in enumerate(rows):
        for j in range(i + 1, len(rows)):
            other, _, begin, end, held = rows[j]
            if other != owner or begin > last:
                break
            if 2 * (min(last, end) - begin + 1) > max(last - first, end - begin) + 1 and share != held:
                worse.add(i if share < held else j)
    return [row for i, row in enumerate(rows) if i not in worse]


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str | tuple[str, ...]] = NOTICES, percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """List every place in ``docs`` (``doc_id``, ``text``) that holds ``percent`` of a notice's shingles.

    Letter case of A-Z and punctuation at the ends of words are ignored. A
    notice given as a tuple has several wordings, which must stand word by word,
    since a single word, such as a version, tells such notices apart; where they
    overlap, the longest counts. So must a notice of fewer than five words. Of
    notices that share most of a place, the one that fits best counts. Returns ``doc_id``, ``license`` (the notice's
    name), ``first_word`` and ``last_word`` (word positions in the text, from 0)
    and ``containment`` (share of the notice's shingles). One row per place, so
    a repeated notice is listed each time; a text that is null, blank or free
    of notices gives no row. Notices without words are ignored.
    """
    templates: list[_Template] = []
    wordings: list[_Wording] = []
    for name, texts in notices.items():
        for text in (texts,) if isinstance(texts, str) else texts:
            bare = _bare_words(pa.array([text]))[0]
            if isinstance(texts, str) and len(bare.hashes) >= WIDTH:
                templates.append(_template(name, bare, percent))
            elif len(bare.hashes):
                wordings.append(_wording(name, name if isinstance(texts, str) else "", bare.hashes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            counted, number = _bare_words(batch.column("text"))
            rows = [(owner, name, int(number[i]), int(number[j]), 1.0) for owner, name, i, j in _short_notices(counted, wordings)]
            found, text = words.shingles(counted, WIDTH) if len(counted.hashes) else (counted.hashes, number)
            for owner, index, first, last, shared in _scan(found, text, templates, percent) if templates and len(found) else ():
                begin, end = int(counted.first[owner]), int(counted.first[owner + 1])
                place = int(number[begin + first]), int(number[min(begin + last + WIDTH, end) - 1])
                rows.append((owner, templates[index].name, *place, shared / len(templates[index].shingles)))
            rows = _best_fits(rows)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            owner, *columns = (pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), *columns],
                names=["doc_id", "license", "first_word", "last_word", "containment"],
            )

    schema = "doc_id long, license string, first_word long, last_word long, containment double"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
