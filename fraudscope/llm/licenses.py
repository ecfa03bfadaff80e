"""Licence notices in documents, found by MinHash bands over overlapping windows.

A template of n shingles is sought in all windows of n shingles.  A window and a
template that agree in one band of their signatures are a candidate; it counts
when the window contains enough of the template's shingles.  A window that holds
a whole template agrees in every band.  One that holds 80 % of it is two thirds
alike, and 24 bands of two values miss it about once in a million times.
Only templates that share a shingle with a text are sought in it.  A template
shorter than a shingle has no signature; its words are compared where its last
one stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.near_copies import WordHashes, mixed
from fraudscope.sources.tables import read_table

GNU_HEADER = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
GNU_NOTICES = ("licensed under the GNU {} Public License, version {}", "licensed under the GNU {} Public License v{}", GNU_HEADER)
CC_NOTICES = (
    "This work is licensed under a Creative Commons {} 4.0 International License",
    "licensed under the Creative Commons {} 4.0 International License",
    "licensed under Creative Commons {} 4.0 International",
)

NAMED_NOTICES = (
    "Released under the {} License", "Licensed under the {} License", "Distributed under the {} License",
    "available under the {} License", "under the terms of the {} License",
    "Released under {} License", "Licensed under {} License", "Distributed under {} License",
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met: {} Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. {} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD_CONDITION = (
    " {} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)

LIST_MARKS = (("1.", "2.", "3."), ("a)", "b)", "c)"), ("*", "*", "*"))


def filled(notices: tuple[str, ...], *values: str) -> tuple[str, ...]:
    return tuple(n.format(*values) for n in notices)


# Usual notices, file headers and distinctive passages of the full texts, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": (
        *filled(GNU_NOTICES, "Affero General", "3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License 2.0",
        "Released under the Apache License 2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": (
        *(BSD_CONDITIONS.format(*marks) for marks in LIST_MARKS),
        *filled(NAMED_NOTICES, "BSD 2-Clause"), *filled(NAMED_NOTICES, "Simplified BSD"),
    ),
    "BSD-3-Clause": (
        *((BSD_CONDITIONS + BSD_THIRD_CONDITION).format(*marks) for marks in LIST_MARKS),
        *filled(NAMED_NOTICES, "BSD 3-Clause"), *filled(NAMED_NOTICES, "New BSD"),
    ),
    # Notices that do not say which of the two is meant.
    "BSD-2-Clause OR BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        *filled(NAMED_NOTICES, "BSD"),
    ),
    "CC-BY-4.0": (*filled(CC_NOTICES, "Attribution"), "Licensed under CC BY 4.0"),
    "CC-BY-NC-4.0": (*filled(CC_NOTICES, "Attribution-NonCommercial"), "Licensed under CC BY-NC 4.0"),
    "CC-BY-SA-4.0": (*filled(CC_NOTICES, "Attribution-ShareAlike"), "Licensed under CC BY-SA 4.0"),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
        "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    ),
    "GPL-2.0": (*filled(GNU_NOTICES, "General", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (*filled(GNU_NOTICES, "General", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        *filled(NAMED_NOTICES, "ISC"),
    ),
    "LGPL-2.1": (*filled(GNU_NOTICES, "Lesser General", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": (*filled(GNU_NOTICES, "Lesser General", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "MIT": (
        *filled(NAMED_NOTICES, "MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
# The machine-readable line of source files.
TEMPLATES = {name: (*texts, *([] if " " in name else [f"SPDX-License-Identifier: {name}"])) for name, texts in TEMPLATES.items()}
SHINGLE = 5
BANDS, ROWS = 24, 2
SIMILAR = 0.8
WORD = re.compile(r"\w+")


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter((hashes[w] for w in words), np.uint64, len(words))


def shingles_of(words: np.ndarray) -> np.ndarray:
    """Hashes of the five-word shingles in order of place; none in shorter texts."""
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - SHINGLE + 1 + i])
    return out


def places_of(words: np.ndarray, phrase: np.ndarray) -> list[int]:
    """Where a short phrase starts."""
    starts = np.flatnonzero(words == phrase[-1]) - len(phrase) + 1
    return [at for at in starts.tolist() if at >= 0 and (words[at : at + len(phrase)] == phrase).all()]


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each window, by doubling the span covered."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def band_keys(shingles: np.ndarray, sizes: list[int]) -> dict[int, list[np.ndarray]]:
    """For each window size, one array of window keys per band."""
    keys: dict[int, list[np.ndarray]] = {n: [] for n in sizes if n <= len(shingles)}
    for band in range(BANDS):
        rows = [mixed(shingles ^ mixed(np.array([band * ROWS + r + 1], np.uint64))) for r in range(ROWS)]
        for n, found in keys.items():
            key = np.full(len(shingles) - n + 1, band, np.uint64)
            for row in rows:
                key = key * np.uint64(0x9E3779B97F4A7C15) + window_minima(row, n)
            found.append(key)
    return keys


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, first word, and share of the template found.

    Of overlapping windows, also of other licences, the one with most of its
    template's shingles counts, then the fullest, then the first. Null and
    short texts have no notices. Repeated rows are searched each; an empty table
    gives an empty result; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        texts = [(name, word_hashes(text, hashes)) for name, texts in templates.items() for text in texts]
        known = [(name, shingles_of(words)) for name, words in texts if len(words) >= SHINGLE]
        short = [(name, words) for name, words in texts if len(words) < SHINGLE]
        last_words = np.unique(np.array([words[-1] for _, words in short], np.uint64))
        holders: dict[int, set[int]] = {}
        for number, (_, template) in enumerate(known):
            for shingle in template.tolist():
                holders.setdefault(shingle, set()).add(number)
        anywhere = np.array(sorted(holders), np.uint64)
        wanted = [(name, s, [k[0] for k in band_keys(s, [len(s)])[len(s)]]) for name, s in known]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text, hashes)
                found: list[tuple[float, float, int, int, str]] = []  # minus shingles, minus share, place, words, name
                if np.isin(words, last_words).any():
                    found += [(-1.0, -1.0, at, len(phrase), name) for name, phrase in short for at in places_of(words, phrase)]
                shingles = shingles_of(words)
                shared = shingles[np.isin(shingles, anywhere)].tolist()
                near = [wanted[i] for i in set().union(*map(holders.__getitem__, set(shared)))]
                keys = band_keys(shingles, sorted({len(template) for _, template, _ in near})) if near else {}
                for name, template, bands in near:
                    n = len(template)
                    if n not in keys:
                        continue
                    hit = np.zeros(len(shingles) - n + 1, bool)
                    for key, band in zip(keys[n], bands):
                        hit |= key == band
                    for at in np.flatnonzero(hit).tolist():
                        share = len(np.intersect1d(shingles[at : at + n], template)) / len(np.unique(template))
                        if share >= similar:
                            found.append((-share * n, -share, at, n + SHINGLE - 1, name))
                taken = np.zeros(len(words), bool)
                for _, share, at, length, name in sorted(found):
                    if not taken[at : at + length].any():
                        taken[at : at + length] = True
                        rows.append((doc_id, name, at, -share))
            yield pd.DataFrame(rows, columns=["doc_id", "license", "first_word", "share"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(search, f"doc_id {kind}, license string, first_word long, share double")


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
