"""Finding license notices in documents.

Every text is covered with overlapping windows as long as the templates. MinHash
bands retrieve the templates that a window may hold, and the exact share of the
template's shingles in the text there decides. With 16 bands of 2 hashes, a
window that shares 0.7 of its shingles with a template misses it once in 48,000
times; each occurrence lies in several windows, the nearest of which shares more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motifwalk.llm import textbytes as tb

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
BANDS, BAND_HASHES = 16, 2

#: Names of licences in short statements, such as 'released under the MIT License'.
NAMES = {
    "MIT": ["MIT License", "MIT-style license", "Expat License", "MIT/Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"],
    "BSD": [
        "BSD License", "BSD-style license", "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License",
        "New BSD License", "Modified BSD License", "Simplified BSD License", "Revised BSD License",
    ],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
}
#: The GNU licences by version; without a version, the statement names none.
GNU = {
    "GPL": ("General", "GPL", ["", "1", "2", "3"]),
    "LGPL": ("Lesser General", "LGPL", ["", "2.1", "3"]),
    "LGPL-2": ("Library General", "LGPL", ["2"]),
    "AGPL": ("Affero General", "AGPL", ["", "1", "3"]),
}
OPENINGS = ["under the", "under", "under a", "under an", "terms of the", "governed by the", "governed by a"]
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "covered", "offered", "shared"]


def _gnu_names() -> dict[str, list[str]]:
    """Short names of each version of the GNU licences."""
    found: dict[str, list[str]] = {}
    for kind, short, versions in GNU.values():
        for version in versions:
            full = f"{kind} Public License"
            names = [f"GNU {full}", full, f"GNU {short}", f"{short} license", short]
            if version:
                ways = [f" version {version}", f" v{version}", f" {version}", f" v. {version}"] + ([] if "." in version else [f" {version}.0", f" version {version}.0", f" v{version}.0"])
                names = [name + way for name in names for way in ways] + [f"{short}v{version}", f"version {version} of the GNU {full}"]
            found.setdefault(f"{short}-{version if '.' in version else version + '.0'}" if version else short, []).extend(names)
    return found


def _statements(names: dict[str, list[str]]) -> dict[str, list[str]]:
    """Short statements with each name, opened with a verb where they would be shorter than a shingle."""
    found: dict[str, list[str]] = {}
    for licence, own in names.items():
        for opening in OPENINGS:
            for name in own:
                text = f"{opening} {name}"
                if len(re.findall(r"\w+", text)) >= SHINGLE_WORDS:
                    found.setdefault(licence, []).append(text)
                elif opening.startswith("under"):
                    found.setdefault(licence, []).extend(f"{start}{verb} {text}" for verb in VERBS for start in ("", "is ", "are "))
    return {licence: _shortest(texts + [re.sub(r"(?i)(lic)ense\b", r"\1ence", t) for t in texts]) for licence, texts in found.items()}


def _shortest(texts: list[str]) -> list[str]:
    """Texts of at least a shingle, without those that start or end with another one."""
    kept: set[tuple[str, ...]] = set()
    for words in sorted({tuple(re.findall(r"[a-z0-9]+", t.lower())) for t in texts}, key=lambda words: (len(words), words)):
        if len(words) >= SHINGLE_WORDS and not any(words[:n] in kept or words[-n:] in kept for n in range(SHINGLE_WORDS, len(words) + 1)):
            kept.add(words)
    return [" ".join(words) for words in sorted(kept)]


def _gnu_notice(what: str, kind: str, version: str) -> str:
    return (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
        f"as published by the Free Software Foundation, either {version}, or (at your option) any later version."
    )


#: Notices by licence: common one-line statements, and the opening or key passage of standard texts.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu_notice("program", "General", "version 3 of the License"),
    ],
    "GPL-2.0": [_gnu_notice("program", "General", "version 2 of the License")],
    "GPL-1.0": [_gnu_notice("program", "General", "version 1")],
    "LGPL-3.0": [_gnu_notice("library", "Lesser General", "version 3 of the License")],
    "LGPL-2.1": [_gnu_notice("library", "Lesser General", "version 2.1 of the License")],
    "LGPL-2.0": [_gnu_notice("library", "Library General", "version 2 of the License")],
    "AGPL-3.0": [_gnu_notice("program", "Affero General", "version 3 of the License")],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
}

STATEMENTS = _statements(NAMES | _gnu_names())
TEMPLATES = {name: NOTICES.get(name, []) + STATEMENTS.get(name, []) for name in NOTICES | STATEMENTS}

#: Letters in lower case, digits and bytes of non-ASCII characters; all else separates words.
PLAIN = np.where([chr(b).isalnum() or b >= 128 for b in range(256)], tb.LOWER, 32).astype(np.uint8)
FACTORS = (2 * np.random.default_rng(11).integers(1, 1 << 31, BANDS * BAND_HASHES) + 1).astype(np.uint32)


def _shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, their first words, and the bounds of each text's words."""
    plain = PLAIN[data]
    starts, ends, of = tb.word_spans(plain, bounds)
    first = tb.whole_windows(of, words)
    return tb.range_hashes(tb.prefix_hashes(tb.word_hashes(plain, starts, ends)), first, first + words), first, of


def _bands(hashes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each band and number of shingles, the band's key at every window of so many shingles.

    The least hash of a window is the least of two that overlap, each a power of
    two long, so all window lengths share the steps.
    """
    for band in range(BANDS):
        keys: dict[int, np.ndarray] = {}
        for k in range(BAND_HASHES):
            least = (hashes >> np.uint64(32)).astype(np.uint32) * FACTORS[band * BAND_HASHES + k]
            span = 1
            for size in sizes:
                if size > len(hashes):
                    break
                while 2 * span <= size:
                    least = np.minimum(least[:-span], least[span:])
                    span *= 2
                n = len(hashes) - size + 1
                window = np.minimum(least[:n], least[size - span : size - span + n])
                keys[size] = keys[size] * np.uint32(0x85EBCA6B) ^ window if k else window
        for size, key in keys.items():
            yield band, size, key


class Templates:
    """Templates by their number of shingles, and the bands under which to find them."""

    def __init__(self, templates: dict[str, list[str]], words: int):
        self.names = [name for name, texts in templates.items() for _ in texts]
        data, bounds = tb.text_bytes(pa.array([t for texts in templates.values() for t in texts], pa.string()))
        hashes, first, of = _shingles(data, bounds, words)
        cut = np.searchsorted(first, of)
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        self.lengths = np.diff(cut)
        self.sizes = sorted({int(n) for n in self.lengths if n})
        self.bands: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for i, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
            for band, size, key in _bands(hashes[a:b], [b - a] if b > a else []):
                keys, of_keys = self.bands.get((band, size), (np.empty(0, np.uint32), np.empty(0, np.int64)))
                self.bands[band, size] = np.append(keys, key), np.append(of_keys, i)
        self.seen = {}
        for at, (keys, of_keys) in self.bands.items():
            order = np.argsort(keys, kind="stable")
            self.bands[at] = keys[order], of_keys[order]
            self.seen[at] = np.zeros(1 << 16, bool)
            self.seen[at][keys >> np.uint32(16)] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of (template, window) that agree in a band; the last windows run over the end of the text."""
        found = [np.empty((0, 2), np.int64)]
        beyond = np.full(max(self.sizes, default=1) - 1, hashes[-1] if len(hashes) else 0, np.uint64)
        for band, size, key in _bands(np.append(hashes, beyond), self.sizes) if len(hashes) else ():
            key = key[: len(hashes)]
            keys, of = self.bands[band, size]
            some = np.flatnonzero(self.seen[band, size][key >> np.uint32(16)])
            low, high = (np.searchsorted(keys, key[some], side) for side in ("left", "right"))
            n = high - low
            own = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            found.append(np.column_stack([of[own], np.repeat(some, n)]))
        return np.unique(np.concatenate(found), axis=0)


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: dict[str, list[str]] | None = None,
    words: int = SHINGLE_WORDS,
    contained: float = LEAST_CONTAINED,
) -> DataFrame:
    """The license notices in each document.

    Returns a row for each occurrence: the id, license, first_word and after_word
    (numbers of words as runs of letters and digits) and share, the part of the
    template's shingles of ``words`` words that stand there; at least
    ``contained``. Of overlapping places for one license the one with the largest
    share counts, then the first. Where places for different licenses share more
    than half of the shorter one, the one with more of its template counts. Case and punctuation don't matter. Null, empty
    and short texts hold no notices; rows with a null id are scanned like others.
    Templates shorter than a shingle find nothing.
    """
    known = Templates(TEMPLATES if templates is None else templates, words)

    def occurrences(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        hashes, first, of = _shingles(data, bounds, words)
        text = np.searchsorted(of, first, "right") - 1
        best: dict[tuple[int, str], list] = {}
        for template, at in known.candidates(hashes).tolist():
            size = int(known.lengths[template])
            own = hashes[at : at + size][text[at : at + size] == text[at]]
            share = float(np.isin(known.sets[template], own).mean())
            if share >= contained:
                start = int(first[at] - of[text[at]])
                best.setdefault((int(text[at]), known.names[template]), []).append((-share, start, start + len(own) + words - 1))
        found: dict[int, list] = {}
        for (i, name), places in best.items():
            kept: list[tuple[int, int]] = []
            for share, start, end in sorted(places):
                if all(end <= a or start >= b for a, b in kept):
                    kept.append((start, end))
                    found.setdefault(i, []).append((share * (end - start - words + 1), share, start, end, name))
        for i, rivals in found.items():
            kept = []
            for _, share, start, end, name in sorted(rivals):
                if all(2 * (min(end, b) - max(start, a)) <= min(end - start, b - a) for a, b in kept):
                    kept.append((start, end))
                    yield i, name, start, end, -share

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = tb.text_bytes(batch.column(1))
            rows = [(a + i, *row) for a, _, own, cut in tb.slices(data, bounds) for i, *row in occurrences(own, cut)]
            at, *columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                [id_column, "license", "first_word", "after_word", "share"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, license string, first_word int, after_word int, share double"
    return docs.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")).mapInArrow(scan, schema)
