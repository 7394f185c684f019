"""Find license notices inside documents.

Every document is covered by overlapping windows of word shingles, in a few sizes that fit the templates. Each
window has a MinHash signature; templates with an equal value in any band are candidates. A notice lies whole in
some window at most four times as large, so with 24 bands of one value a notice that holds 80 % of its
template is retrieved with a probability over 0.999. Candidates are then verified exactly: the share of the
template's shingles that the document has in and around the window. If the license has a version, it must be there.

SPDX-License-Identifier lines name their licenses themselves and are read as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedex.llm.words import chunks, shingle_hashes, word_hashes

SHINGLE = 5
BANDS = 24
# Bytes of text whose windows are hashed at once, so that they stay in the processor's cache.
CHUNK_BYTES = 1 << 18

# GNU licenses by SPDX identifier: name and version.
GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Names that notices use, by SPDX identifier; without a version where the notice gives none.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "Apache": ("the Apache License",),
    "MIT": ("the MIT License", "the terms of the MIT License"),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "GPL": ("the GNU General Public License",),
    "LGPL": ("the GNU Lesser General Public License",),
    "AGPL": ("the GNU Affero General Public License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "MPL": ("the Mozilla Public License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
}
for _key, (_name, _version) in GNU.items():
    _long = _version if "." in _version else f"{_version}.0"
    NAMES[_key] = (f"the {_name}, version {_version}", f"the {_name} v{_version}", f"the {_name} v{_long}")
for _key, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _kind in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        NAMES[f"CC-{_key}-{_version}"] = (f"CC {_key} {_version}", f"a Creative Commons {_name} {_version} {_kind} License")
VERBS = ("licensed under", "released under", "distributed under", "available under")
# What the standard file headers say, whatever they call the program.
GNU_HEADERS = (
    "under the terms of the {} as published by the Free Software Foundation, either version {} of the License",
    "under the terms of the {} as published by the Free Software Foundation; version {} of the License",
    "under the terms of the {} version {} as published by the Free Software Foundation",
)
HEADERS = [(key, header.format(*names)) for key, names in GNU.items() for header in GNU_HEADERS] + [
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]
# Opening paragraphs of licenses that are often copied whole.
TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software, and to permit persons to whom the Software is furnished to do so",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "BSD-2-Clause": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSD-3-Clause": "nor the names of its contributors may be used to endorse or promote products derived from this software without "
                    "specific prior written permission",
}
# Licenses whose text begins with that of others. Found shortly after these, they stand for both.
EXTENDS = {"BSD-2-Clause": ("BSD",), "BSD-3-Clause": ("BSD-2-Clause", "BSD")}
# Words between the parts of one license at most.
PART_GAP = 40
# Title lines of whole license texts.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}


def notice_templates() -> list[tuple[str, str]]:
    """(license, text) of all built-in templates: each verb with each name, file headers, and the longer texts."""
    return [(key, f"{verb} {name}") for key, names in NAMES.items() for name in names for verb in VERBS] + [
        *HEADERS, *TEXTS.items(), *TITLES.items()]


_ID = r"\(*[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?\)*"
_SPDX = re.compile(rf"(?<!\w)SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:and|or|with)[ \t]+{_ID})*)", re.I | re.A)


def spdx_licenses(text: str) -> Iterator[tuple[str, int, int]]:
    """(license, start, end) for each license that an SPDX line names, with the place of the line's words.

    Whether later versions are allowed does not matter, and exceptions (after `with`) are no licenses.
    """
    known = {name.lower(): name for name in [*NAMES, *TEXTS]}
    for line in _SPDX.finditer(text):
        for name in re.split(r"\s+(?:and|or)\s+", line[1], flags=re.I):
            name = re.sub(r"(?:-only|-or-later|\+)$", "", name.split()[0].strip("()"), flags=re.I)
            if name.upper() not in ("NONE", "NOASSERTION"):
                yield known.get(name.lower(), name), line.start(), line.end()


def _versioned(name: str, text: str, shingles: np.ndarray) -> np.ndarray:
    """Those of a template's shingles, given in order, that hold the version in the license's name."""
    version = re.search(r"-(\d+)(?:\.([1-9]\d*))?", name)
    words = [re.sub(r"^v(?=\d)", "", word) for word in re.findall(r"[^\x00-/:-@\[-`{-\x7F]+", text.lower())]
    wanted = [part for part in version.groups() if part] if version else []
    spans = [words[i:i + SHINGLE] for i in range(len(shingles))]
    return shingles[[bool(wanted) and any(span[k:k + len(wanted)] == wanted for k in range(len(span))) for span in spans]]


@dataclass
class _Class:
    """Templates of up to `size` shingles, and their MinHash values."""

    size: int
    templates: list[int]
    known: np.ndarray  # which low 16 bits occur in a value of each band
    values: list[dict[int, list[int]]]


def _steps() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _classes(sets: list[np.ndarray]) -> list[_Class]:
    found = {}
    for index, own in enumerate(sets):
        size = max(2, 1 << (len(own) - 1).bit_length())
        group = found.setdefault(size, _Class(size, [], np.zeros((BANDS, 1 << 16), bool), [{} for _ in range(BANDS)]))
        group.templates.append(index)
        for band, step in enumerate(_steps()):
            value = int((own * step).min())
            group.known[band, value & 0xFFFF] = True
            group.values[band].setdefault(value, []).append(index)
    return list(found.values())


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = 0.8) -> DataFrame:
    """(doc_id, license, containment, first_word, n_words) for every license found in `docs(doc_id, text)`.

    A license is reported once per row, with its best-contained template and the span of words (counted from 0,
    separated by white space and punctuation) that holds the template's shingles. Letter case does not matter.
    Null, empty and notice-free texts give no row, rows that repeat a doc_id are each scanned, and other columns
    are ignored. Templates are a short list that every task holds; those without words are ignored. SPDX lines are
    read unless templates are given.
    """
    tagged = templates is None
    templates = [t for t in (notice_templates() if templates is None else templates) if any(map(str.isalnum, t[1]))]
    hashes, starts = shingle_hashes(*word_hashes(pa.array([text for _, text in templates], pa.string()), False), SHINGLE)
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:])]
    versions = [_versioned(*template, hashes[a:b]) for template, a, b in zip(templates, starts, starts[1:])]
    names, groups = [name for name, _ in templates], _classes(sets)
    kind = dict(docs.dtypes)["doc_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            words, bounds = word_hashes(batch.column("text"), False)
            shingles, firsts = shingle_hashes(words, bounds, SHINGLE)
            best: dict[tuple[int, str], tuple[float, int, int, int]] = {}
            for document in _spdx_rows(batch.column("text")) if tagged else ():
                text = batch.column("text")[document].as_py()
                for name, start, end in spdx_licenses(text):
                    _, counts = word_hashes(pa.array([text[:start], text[start:end]]), False)
                    found = (1.0, -int(counts[1]), int(counts[2] - counts[1]), -1)
                    best[document, name] = max(best.get((document, name), found), found)
            for document, template, low, high in _candidates(shingles, firsts, groups):
                inside = np.flatnonzero(np.isin(shingles[low:high], sets[template]))
                share = len(np.unique(shingles[low:high][inside])) / len(sets[template])
                if share >= containment and (not len(versions[template]) or np.isin(versions[template], shingles[low:high]).any()):
                    start = low - int(firsts[document]) + int(inside[0])
                    found = (share, -start, min(int(inside[-1] - inside[0]) + SHINGLE, int(bounds[document + 1] - bounds[document])), template)
                    key = (document, names[template])
                    best[key] = max(best.get(key, found), found)
            _join_parts(best)
            keys = sorted(key for key in best if not _outdone(key, best, sets))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([d for d, _ in keys], pa.int64())), pa.array([n for _, n in keys], pa.string()),
                pa.array([best[k][0] for k in keys], pa.float64()), pa.array([-best[k][1] for k in keys], pa.int64()),
                pa.array([best[k][2] for k in keys], pa.int64())], ["doc_id", "license", "containment", "first_word", "n_words"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        find, f"doc_id {kind}, license string, containment double, first_word long, n_words long")


def _spdx_rows(texts: pa.Array) -> list[int]:
    return np.flatnonzero(pc.fill_null(pc.match_substring(texts, "SPDX-License-Identifier:", ignore_case=True), False)).tolist()


def _join_parts(best: dict[tuple[int, str], tuple[float, int, int, int]]) -> None:
    """Let a license that extends another one stand for it, with the words of both, if it follows closely."""
    for document, name in sorted(best, reverse=True):
        for part in EXTENDS.get(name, ()):
            if (document, part) in best and (document, name) in best:
                share, negative, size, template = best[document, name]
                _, first, length, _ = best[document, part]
                if 0 <= first - negative <= length + PART_GAP:
                    best[document, name] = share, first, first - negative + size, template
                    del best[document, part]


def _outdone(key: tuple[int, str], best: dict[tuple[int, str], tuple[float, int, int, int]], sets: list[np.ndarray]) -> bool:
    """Whether another license fits a part of the same words better, or as well with a template that includes this one.

    Another version of a license does the first, and a name with its version the second.
    """
    share, negative, size, template = best[key]
    start = -negative
    return any(document == key[0] and -at < start + size and start < length - at
               and (other > share or other == share and min(template, longer) >= 0 and len(sets[template]) < len(sets[longer])
                    and np.isin(sets[template], sets[longer]).all())
               for (document, _), (other, at, length, longer) in best.items())


def _candidates(shingles: np.ndarray, firsts: np.ndarray, groups: list[_Class]) -> Iterator[tuple[int, int, int, int]]:
    """(document, template, low, high): documents whose shingles low to high may hold the template.

    Windows consist of three blocks of half the class size and begin at every block, so any passage of the class
    size lies whole in one. They run on over document borders; the spans returned do not.
    """
    if not len(shingles):
        return
    steps, found = _steps(), set()
    for group in groups:
        half = group.size // 2
        blocks = np.arange(0, len(shingles), half)
        for band in range(BANDS):
            lowest = shingles * steps[band]
            if half > 1:
                lowest = np.minimum.reduceat(lowest, blocks)
            padded = np.append(lowest, np.full(2, 2**64 - 1, np.uint64))
            lowest = np.minimum(np.minimum(padded[:-2], padded[1:-1]), padded[2:])
            for window in np.flatnonzero(group.known[band][(lowest & np.uint64(0xFFFF)).view(np.int64)]):
                for template in group.values[band].get(int(lowest[window]), ()):
                    found.add((int(window) * half, int(window) * half + 3 * half, template))
    for low, high, template in found:
        document = int(np.searchsorted(firsts, low, side="right")) - 1
        while document < len(firsts) - 1 and firsts[document] < high:
            start, end = max(low, int(firsts[document])), min(high, int(firsts[document + 1]))
            if start < end:
                yield document, template, start, end
            document += 1
