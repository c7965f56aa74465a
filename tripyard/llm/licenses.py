"""License scans: which license notices a text contains, how completely, and where.

Runs of three words of every template are fingerprints; winnowing keeps enough
of them that any four words in common share one.  An inverted index of these
leads from a text to candidate templates and places, and an alignment in a band
around each place tells how much of the template is there.  Whole license texts
are found in the same way, by winnowed runs that they have once, and aligned
between these.  Names with a version, such as ``GPLv3``, are too short for
fingerprints; like SPDX tags, they are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .decontamination import words_of

GRAM = 3  # words of a fingerprint
WINNOW = 2  # of so many neighbouring fingerprints, one is kept
BAND = 6  # words by which text and template may run apart
COVERAGE = 0.8  # of a template's words that must be there
TEXT_WINNOW = 4  # the same for whole license texts
LONGEST = 40  # words of a notice; what is longer is a whole license text
TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*([(]*[0-9A-Za-z.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[0-9A-Za-z.+-]+)*)")

_VERSION = rb"(?:,?\s+[Vv]ersion\s+|,?\s*-?[Vv]?\.?\s?)([1-4](?:\.[01])?)(?![.-]?\d)"
# Names of licenses in running text: a word that must be there, the pattern, and the SPDX identifier of what it found.
NAMES = [
    (b"MIT", rb"\bMIT\s+[Ll]icen[sc]ed?\b|\b[Ll]icen[sc]ed?(?::|\s+under(?:\s+the)?)\s+MIT\b", "MIT"),
    (b"ISC", rb"\bISC\s+[Ll]icen[sc]ed?\b|\b[Ll]icen[sc]ed?(?::|\s+under(?:\s+the)?)\s+ISC\b", "ISC"),
    (b"BSD", rb"\bBSD[ -]([234])-[Cc]lause\b(?:\s+[Ll]icen[sc]e\b)?", "BSD-{}-Clause"),
    (b"BSD", rb"\b([234])-[Cc]lause\s+BSD\b(?:\s+[Ll]icen[sc]e\b)?", "BSD-{}-Clause"),
    (b"Apache", rb"\bApache(?:\s+[Ll]icen[sc]e)?" + _VERSION, "Apache-{}"),
    (b"Mozilla", rb"\bMozilla\s+Public\s+[Ll]icen[sc]e" + _VERSION, "MPL-{}"),
    (b"MPL", rb"\bMPL" + _VERSION, "MPL-{}"),
    (b"General Public", rb"\b(?:GNU\s+)?General\s+Public\s+[Ll]icen[sc]e" + _VERSION, "GPL-{}"),
    (b"Lesser", rb"\b(?:GNU\s+)?Lesser\s+General\s+Public\s+[Ll]icen[sc]e" + _VERSION, "LGPL-{}"),
    (b"Affero", rb"\b(?:GNU\s+)?Affero\s+General\s+Public\s+[Ll]icen[sc]e" + _VERSION, "AGPL-{}"),
    (b"GPL", rb"\b(?:GNU\s+)?GPL" + _VERSION, "GPL-{}"),
    (b"LGPL", rb"\b(?:GNU\s+)?LGPL" + _VERSION, "LGPL-{}"),
    (b"AGPL", rb"\b(?:GNU\s+)?AGPL" + _VERSION, "AGPL-{}"),
    (b"CC", rb"\bCC[ -](BY(?:-NC)?(?:-SA|-ND)?[ -][1-4]\.0)(?![.]?\d)", "CC-{}"),
]
NAME_PATTERNS = [(word, re.compile(pattern), name) for word, pattern, name in NAMES]

# Words that tell licenses apart: a notice has those of its template, in the same order, and no others between them.
MARKS = frozenset(
    "apache mit isc bsd gnu gpl lgpl agpl lesser library affero mozilla mpl eclipse boost unlicense creative cc cc0 attribution "
    "nc nd sa noncommercial commercial noderivatives noderivs derivatives sharealike alike clause 1 2 3 4 5 v1 v2 v3 gplv2 gplv3 lgplv3 agplv3".split()
)


def _creative_commons() -> dict[str, list[str]]:
    """The usual notices of the six attribution licenses, in both spellings of their names."""
    long = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    spaced = {"NonCommercial": "Non-Commercial", "NoDerivatives": "NoDerivs", "ShareAlike": "Share Alike"}
    found = {}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        names = ["-".join(long[c] for c in code.split("-")), "-".join(spaced.get(long[c], long[c]) for c in code.split("-"))]
        for version, reach in (("4.0", "International"), ("3.0", "Unported")):
            sentences = [f"This work is licensed under a Creative Commons {name} {version} {reach} License" for name in dict.fromkeys(names)]
            found[f"CC-{code}-{version}"] = [f"Licensed under CC {code} {version}", *sentences]
    return found


def _gnu() -> dict[str, list[str]]:
    """The usual notices of the GNU licenses."""
    found = {}
    for code, kind, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
        for version in versions:
            name = f"GNU {kind}General Public License"
            found[f"{code}-{version if '.' in version else version + '.0'}"] = [
                f"{name}, version {version}",
                f"This work is licensed under the {name}, version {version}",
                f"{name} as published by the Free Software Foundation, version {version}",
                f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
            ]
    return found


# Wording of license notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT License",
    ],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Licensed under the 2-Clause BSD License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Licensed under the 3-Clause BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "Released under the Unlicense"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    **_creative_commons(),
    **_gnu(),
}

FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))


class Index(NamedTuple):
    """Templates as word numbers, the inverted index of their fingerprints, and one of whole license texts."""

    vocabulary: dict[bytes, int]
    marks: frozenset[int]
    templates: list[tuple[str, np.ndarray]]
    places: dict[int, list[tuple[int, int]]]  # fingerprint -> (template, word)
    keys: np.ndarray
    texts: list[tuple[str, np.ndarray]]
    runs: np.ndarray  # sorted; winnowed runs of words that a license text has once
    run_text: np.ndarray
    run_place: np.ndarray


def whole_texts() -> dict[str, str]:
    """Whole license texts, by SPDX identifier."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _grams(words: np.ndarray, base: int) -> np.ndarray:
    """A number for every run of ``GRAM`` known words, 0 where one is unknown."""
    n = max(0, len(words) - GRAM + 1)
    key, whole = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for k in range(GRAM):
        key = key * base + words[k : k + n]
        whole &= words[k : k + n] > 0
    return np.where(whole, key, 0)


def _winnowed(grams: np.ndarray, window: int) -> set[int]:
    """Places of the least fingerprint in every ``window`` neighbouring ones."""
    mixed = (grams * 0x9E3779B1) % (1 << 32)  # so that what is kept does not depend on the alphabet
    return {i + int(np.argmin(mixed[i : i + window])) for i in range(max(1, len(grams) - window + 1)) if len(grams)}


def index_templates(templates: Mapping[str, Sequence[str]] = TEMPLATES, texts: Mapping[str, str] | None = None) -> Index:
    """Index every template of at least ``GRAM`` words, and whole license texts: those of ``whole_texts`` if None."""
    vocabulary: dict[bytes, int] = {}
    numbers = lambda text: np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text.encode())], dtype=np.int64)
    marks = frozenset(numbers(" ".join(sorted(MARKS))).tolist())
    notices = [(name, numbers(t)) for name, group in templates.items() for t in group]
    wholes = [(name, numbers(t)) for name, t in (whole_texts() if texts is None else texts).items()]
    places: dict[int, list[tuple[int, int]]] = {}
    for number, (_, words) in enumerate(notices):
        grams = _grams(words, len(vocabulary) + 1)
        for i in _winnowed(grams, WINNOW):
            places.setdefault(int(grams[i]), []).append((number, i))
    runs = [np.zeros((3, 0), dtype=np.int64)]
    for number, (_, words) in enumerate(wholes):
        all_grams = _grams(words, len(vocabulary) + 1)
        grams, first, count = np.unique(all_grams, return_index=True, return_counts=True)
        once = (count == 1) & np.isin(first, list(_winnowed(all_grams, TEXT_WINNOW)))
        runs.append(np.stack([grams[once], np.full(once.sum(), number), first[once]]))
    table = np.concatenate(runs, axis=1)
    table = table[:, np.argsort(table[0], kind="stable")]
    return Index(vocabulary, marks, notices, places, np.array(sorted(places), dtype=np.int64), wholes, *table)


def align(template: np.ndarray, words: np.ndarray, offset: int, band: int = BAND, marks: frozenset[int] = frozenset()) -> tuple[int, int, int]:
    """Template words found in order near ``offset``, with the first and the end of the text's words they cover.

    Word ``i`` of the template is looked for within ``band`` words of
    ``offset + i``.  Most matches win, then the shortest stretch of text.
    ``marks`` in the template must all be found, with no other mark between.
    """
    low = max(0, offset - band)
    passed = np.cumsum([0, *[w in marks for w in words[low : offset + len(template) + band + 1].tolist()]]).tolist()
    opened = False  # whether a mark of the template lies behind
    # For each last word in the text: (matches, -first word)
    best: dict[int, tuple[int, int]] = {}
    for i, word in enumerate(template.tolist()):
        here = {}
        for j in range(max(0, offset + i - band), min(len(words), offset + i + band + 1)):
            if words[j] == word:
                before = [(m + 1, s) for e, (m, s) in best.items() if e < j and passed[e + 1 - low] == passed[j - low]]
                if before or not opened:
                    here[j] = max(before, default=(1, -j))
        if word in marks:
            best, opened = {}, True
        for j, found in here.items():
            best[j] = max(found, best.get(j, found))
    if not best:
        return 0, 0, 0
    end, (matches, first) = max(best.items(), key=lambda x: (x[1][0], x[1][1] - x[0]))
    return matches, -first, end + 1


def _chain(places: Sequence[int]) -> list[int]:
    """Indices of a longest rising subsequence."""
    ends, last, before = [], [], []
    for i, place in enumerate(places):
        k = bisect_left(ends, place)
        before.append(last[k - 1] if k else -1)
        ends[k : k + 1], last[k : k + 1] = [place], [i]
    chain = [last[-1]] if last else []
    while chain and before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def _common(a: Sequence[int], b: Sequence[int]) -> tuple[int, int, int]:
    """Most words that ``a`` and ``b`` have in the same order, in a band around their diagonal, with their first place and end in ``b``."""
    slack = abs(len(b) - len(a)) + BAND
    row = {}  # by words of ``b`` passed: (matches, -first place)
    for i, word in enumerate(a):
        new, best = {}, (0, 0)
        for j in range(max(0, i - slack), min(len(b), i + slack + 1)):
            if b[j] == word:
                matches, first = row.get(j, (0, 0))
                best = max(best, (matches + 1, first if matches else -j))
            best = new[j + 1] = max(best, row.get(j + 1, (0, 0)))
        row = new
    matches, first = max(row.values(), default=(0, 0))
    return matches, -first, min((j for j, x in row.items() if x[0] == matches), default=0)


def _compare(template: np.ndarray, words: np.ndarray, at: np.ndarray, place: np.ndarray) -> tuple[int, int, int]:
    """As ``align``, for a whole license text: runs in common hold it in place, and the words between them are compared."""
    chain = _chain(place.tolist())
    anchors = [(-1, max(-1, int(at[chain[0]] - place[chain[0]]) - BAND - 1)), *((int(place[i]) + k, int(at[i]) + k) for i in chain for k in range(GRAM))]
    anchors.append((len(template), min(len(words), anchors[-1][1] + len(template) - anchors[-1][0] + BAND)))
    matches, low, high = 0, len(words), 0
    p, q = anchors[0]
    for i, j in anchors[1:]:
        if i <= p or j <= q:
            continue
        between, start, stop = _common(template[p + 1 : i].tolist(), words[q + 1 : j].tolist())
        if between:
            matches, low, high = matches + between, min(low, q + 1 + start), q + 1 + stop
        if i < len(template):
            matches, low, high = matches + 1, min(low, j), j + 1
        p, q = i, j
    return matches, low, high


def _whole(words: np.ndarray, grams: np.ndarray, index: Index, least: float) -> Iterator[tuple[str, int, int, int, int]]:
    """Whole license texts among ``words``: name, words of the license, of them found, first word and end."""
    low, high = np.searchsorted(index.runs, grams, "left"), np.searchsorted(index.runs, grams, "right")
    count = np.where(grams > 0, high - low, 0)
    at = np.repeat(np.arange(len(grams)), count)
    hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))
    kinds = index.run_text[hit]
    for number in np.flatnonzero(np.bincount(kinds, minlength=len(index.texts))).tolist():
        name, template = index.texts[number]
        enough = len(template) * least / 8 / TEXT_WINNOW * 2  # a text with that many of the words has more runs in common
        own = kinds == number
        if own.sum() < enough:
            continue
        here, place = at[own], index.run_place[hit[own]]
        shift = here - place
        order = np.argsort(shift, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(shift[order]) > max(BAND, len(template) // 10)) + 1):
            if len(group) >= enough:
                group = np.sort(group)
                matches, start, stop = _compare(template, words, here[group], place[group])
                if matches >= least * len(template):
                    yield name, len(template), matches, start, stop


def scan(text: bytes | None, index: Index, least: float = COVERAGE) -> list[dict]:
    """License notices, texts and SPDX tags in a UTF-8 text, in order, with their place in code points, the end exclusive.

    Where several overlap, the one with most words found, less those missing, is
    reported; a name alone comes last, the longest first.
    """
    words = np.array([index.vocabulary.get(w, 0) for w in words_of(text)], dtype=np.int64)
    grams = _grams(words, len(index.vocabulary) + 1)
    hits = np.flatnonzero(np.isin(grams, index.keys) & (grams > 0)).tolist()
    tags = list(TAG.finditer(text or b""))
    named = [(m, name) for word, pattern, name in NAME_PATTERNS if text and word in text for m in pattern.finditer(text)]
    found = list(_whole(words, grams, index, least))
    tried: dict[int, set[int]] = {}
    for hit in hits:
        for number, place in index.places[int(grams[hit])]:
            offset = hit - place
            if any(abs(offset - x) <= BAND // 2 for x in tried.get(number, set()) & set(range(offset - BAND, offset + BAND + 1))):
                continue
            tried.setdefault(number, set()).add(offset)
            name, template = index.templates[number]
            if not index.marks.intersection(template.tolist()) <= set(words[max(0, offset - BAND) : offset + len(template) + BAND].tolist()):
                continue
            matches, start, stop = align(template, words, offset, marks=index.marks)
            if matches >= least * len(template):
                found.append((name, len(template), matches, start, stop))
    if not found and not tags and not named:
        return []
    spans = [m.span() for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text)]
    # "2.1" is not version 2, though "2.0" is.
    cut = lambda stop: stop < len(spans) and text[spans[stop - 1][1] : spans[stop][0]] in (b".", b"-") and int(words[stop]) in index.marks
    ranked = [(2 * n - size, spans[a][0], spans[b - 1][1], name, n / size) for name, size, n, a, b in found if size > LONGEST or not cut(b)]
    for tag in tags:
        ids = [m for m in re.finditer(rb"[0-9A-Za-z.+-]+", tag[1]) if m[0] not in (b"AND", b"OR")]
        plain = [m for i, m in enumerate(ids) if m[0] != b"WITH" and (i == 0 or ids[i - 1][0] != b"WITH")]
        ranked += [(1, tag.start(1) + m.start(), tag.start(1) + m.end(), re.sub(r"(-only|-or-later|\+)$", "", m[0].decode()), 1.0) for m in plain]
    for m, name in named:
        version = (m[1] if m.re.groups else b"").decode().replace(" ", "-")
        ranked.append((0, *m.span(), name.format(f"{version}.0" if name.endswith("-{}") and version.isdigit() else version), 1.0))
    best: list[tuple] = []
    for x in sorted(ranked, key=lambda x: (-x[0], x[1] - x[2] if x[0] == 0 else 0, x[1:])):
        if all(x[2] <= y[1] or y[2] <= x[1] for y in best):
            best.append(x)
    place = lambda byte: len(text[:byte].decode())
    return [{"license": name, "coverage": c, "start": place(a), "stop": place(b)} for _, a, b, name, c in sorted(best, key=lambda x: x[1])]


def notices(text: Column, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = COVERAGE) -> Column:
    """Every text's license notices; an empty array for null, empty and other texts without one."""
    index = index_templates(templates)

    def run(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("stop", pa.int64())])
        return pa.array([scan(t, index, least) for t in texts.to_pylist()], pa.list_(kind))

    return F.arrow_udf(run, FOUND).asNondeterministic()(text.cast("binary"))
