"""Licence notices in documents, found by MinHash and confirmed by containment.

Each licence template is a set of word shingles.  A text is read in overlapping
windows as long as the template, an eighth of its length apart, so some window
lies within a sixteenth of every occurrence.  A window whose least hash under any
of the hash functions is that of a template retrieves it.  Even if a fifth of the
shingles differ, window and template share six in ten, and 12 bands of one value
miss such a pair once in 60,000 times.  The shingles around a retrieved template are
then compared with it exactly.

The least hashes of all windows come from a few passes of pairwise minima over the
words of a batch, whatever the number of templates.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retentio.llm.storage import bounded_batches, read_documents
from retentio.llm.words import ALPHANUMERIC, Texts, run_hashes, texts_of, words_of

#: Notices and grants by SPDX identifier, in the wording that their licences prescribe or that is customary.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MIT", "under the terms of the MIT License"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    (
        "GPL-3.0",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "GPL-2.0",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.0",
        "it under the terms of the GNU Library General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "EPL-1.0",
        "are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",
    ),
    (
        "EPL-2.0",
        "are made available under the terms of the Eclipse Public License 2.0 which is available at",
    ),
    (
        "CC0-1.0",
        "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0",
    ),
]
#: Machine-readable tags; those of identifiers of one word, such as MIT, are too short to be told by five-word shingles.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES}) if "-" in name]
#: Whole licences, by files named after their identifiers.
TEMPLATES += [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files("retentio.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
SHINGLE = 5
BANDS = 12


class Template(NamedTuple):
    license: str
    shingles: np.ndarray
    least: np.ndarray


def _band_factors() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return random.integers(0, 2**32, BANDS, dtype=np.uint32), random.integers(0, 2**32, BANDS, dtype=np.uint32) | np.uint32(1)


def _banded(shingles: np.ndarray) -> Iterator[np.ndarray]:
    """The shingles under each hash function."""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    for mask, factor in zip(*_band_factors()):
        yield (halves ^ mask) * factor


def templates(texts: list[tuple[str, str]]) -> list[Template]:
    """Shingles and least hashes of each licence text; a text needs at least five words."""
    found = []
    for name, text in texts:
        shingles = run_hashes(words_of(next(texts_of(pa.array([text]))), ALPHANUMERIC).hashes, SHINGLE)
        found.append(Template(name, shingles, np.array([b.min() for b in _banded(shingles)])))
    return found


def _retrieved(shingles: np.ndarray, known: list[Template]) -> list[np.ndarray]:
    """For each template the windows, by their first shingle, that share a band with it."""
    hits: list[list[np.ndarray]] = [[] for _ in known]
    for band, values in enumerate(_banded(shingles)):
        span = 1
        for nth in sorted(range(len(known)), key=lambda i: len(known[i].shingles)):
            width = len(known[nth].shingles)
            while 2 * span <= width and len(values) > span:
                values = np.minimum(values[:-span], values[span:])
                span *= 2
            step = max(1, width // 8)
            first, second = values[::step], values[width - span :: step] if width > span else values[::step]
            count = min(len(first), len(second))
            hits[nth].append(np.flatnonzero(np.minimum(first[:count], second[:count]) == known[nth].least[band]) * step)
    return [np.unique(np.concatenate(h)) for h in hits]


def find_licenses(texts: Texts, known: list[Template], percent: int = 80) -> list[tuple[int, str, int, int, float]]:
    """Text number, licence, first byte, end and share of the template's shingles for each notice found."""
    words = words_of(texts, ALPHANUMERIC)
    shingles = run_hashes(words.hashes, SHINGLE)
    if not len(shingles):
        return []
    found, matched = [], {}
    for template, windows in zip(known, _retrieved(shingles, known)):
        width = len(template.shingles)
        margin = max(width // 4, SHINGLE - 1)
        end = -1
        for window in windows.tolist():
            if window < end:
                continue
            text = int(np.searchsorted(words.offsets, window + width // 2, side="right")) - 1
            low = max(int(words.offsets[text]), window - margin)
            high = min(int(words.offsets[text + 1]) - SHINGLE + 1, window + width + margin)
            if low >= high:
                continue
            places = low + np.flatnonzero(np.isin(shingles[low:high], template.shingles))
            share = len(np.unique(shingles[places])) / len(np.unique(template.shingles))
            if 100 * share >= percent:
                first, end = int(places[0]), int(places[-1]) + 1
                base = int(texts.offsets[text])
                notice = text, template.license, int(words.starts[first]) - base, int(words.ends[end + SHINGLE - 2]) - base, share
                found.append(notice)
                matched[notice] = len(np.unique(shingles[places]))
    # Of notices that overlap, such as two versions of one licence or a licence and its first words, the one with most in common counts.
    best: list[tuple[int, str, int, int, float]] = []
    taken: list[tuple[int, int, int]] = []  # in order and apart, so only the two next to a notice can overlap it
    for notice in sorted(found, key=lambda n: (n[0], -matched[n], -n[4], n[2] - n[3])):
        span = notice[0], notice[2], notice[3]
        at = bisect(taken, span)
        if not any(t[0] == span[0] and t[1] < span[2] and span[1] < t[2] for t in taken[max(0, at - 1) : at + 1]):
            taken.insert(at, span)
            best.append(notice)
    return sorted(best)


def license_notices(docs: DataFrame, texts: list[tuple[str, str]] | None = None, percent: int = 80) -> DataFrame:
    """Find the licence notices in all documents.

    Returns one row per notice: ``doc_id``, ``license``, ``start`` and ``end`` (bytes
    of the UTF-8 text, the end not included) and ``containment``, the share of the
    template's five-word shingles found there.  Words are runs of letters and
    digits, without regard to the case of A-Z.  Documents without a notice, null and
    empty texts have no row; repeated rows are reported each.
    """
    bounded_batches(docs.sparkSession)
    known = templates(TEMPLATES if texts is None else texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts_of(batch.column("text")):
                found = find_licenses(part, known, percent)
                if found:
                    text, name, start, end, share = zip(*found)
                    ids = batch.column("doc_id").take(pa.array([part.first + t for t in text]))
                    yield pa.record_batch({"doc_id": ids, "license": pa.array(name), "start": pa.array(start), "end": pa.array(end), "containment": pa.array(share)})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, start long, end long, containment double")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All licence notices in the ``documents`` table."""
    return license_notices(read_documents(spark, folder))
