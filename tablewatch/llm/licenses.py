"""License notices in texts, also reworded, cut or reflowed ones.

Runs of words of whole license texts and of long notices are fingerprinted, and winnowing
picks some for an inverted index. A short notice that names its license must hold the telling
word of the name, which is looked up instead. Hits on neighbouring diagonals make a
candidate, and an alignment of the template with the text within a band around them tells how
much of the template is there and where. In notices, words that tell related licenses apart,
such as versions, must be the template's own; of similar whole texts, the one with the most
words in common is meant. Names that follow a notice ("... and the GPL") count too.
Lines with a license identifier (SPDX) are read as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The GNU licenses: short name, what stands before "Public License", and versions.
GNU = (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("1.0", "3.0")))
GNU_NOTICES = (
    "This work is licensed under the GNU {long} Public License, version {version}.",
    "Licensed under the GNU {long} Public License, version {version}.",
    "Licensed under version {version} of the GNU {long} Public License.",
    "Licensed under {short} {version}.",
    "under the terms of the GNU {long} Public License, version {version}, as published by the Free Software Foundation",
    "under the terms of the GNU {long} Public License as published by the Free Software Foundation, version {version} of the License",
    "you can redistribute it and/or modify it under the terms of the GNU {long} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
)

CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices of each version, and those that name none."""
    for short, long, versions in GNU:
        yield short, f"Licensed under the GNU {long} Public License."
        yield short, f"Licensed under {short}."
        for version in versions:
            for notice in GNU_NOTICES:
                yield f"{short}-{version}", notice.format(short=short, long=long, version=version)


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    """Notices of each license and version, and those that name no version."""
    for short in CREATIVE_COMMONS_LICENSES:
        long = "-".join(CREATIVE_COMMONS[part] for part in short.split("-"))
        yield f"CC-{short}", f"This work is licensed under a Creative Commons {long} License."
        yield f"CC-{short}", f"Licensed under CC {short}."
        for version in CREATIVE_COMMONS_VERSIONS:
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} International License."
            yield f"CC-{short}-{version}", f"Licensed under a Creative Commons {long} {version} License."
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."


#: Notices by license identifier, as their authors publish them or as texts commonly name them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", "Licensed under Apache 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under MIT."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    *gnu_notices(),
    *creative_commons_notices(),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: Words that tell the licenses of a family apart, one family a line. Version numbers do so too.
FAMILIES = (
    ("general", "lesser", "library", "affero"),
    ("gpl", "lgpl", "agpl", "apache", "mit", "bsd", "mozilla"),
    ("attribution", "noncommercial", "noderivatives", "sharealike"),
    ("cc", "by", "nc", "nd", "sa"),
    ("unencumbered",),
)

#: Names that no notice of another license holds.
NAMES = ("apache", "mit", "bsd", "mozilla")

#: Words that may be left out of a license's name, and what stands between the names of several licenses.
FILLERS = ("the", "a", "of", "terms", "gnu", "creative", "commons", "license", "version", "international", "and", "or", "both", "either")
between_names = re.compile(r"[^.;:]*(?:[,/&+]|\b(?:and|or)\b)[^.;:]*").fullmatch
NAMING = "Licensed under "

#: Other spellings, and verbs that notices use alike.
SPELLINGS = {
    "licence": "license", "licences": "license", "licenses": "license", "licenced": "licensed", "released": "licensed", "distributed": "licensed",
    "v": "version", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl",
    "commercial": "noncommercial", "alike": "sharealike", "derivatives": "noderivatives", "derivs": "noderivatives", "noderivs": "noderivatives",
}

#: Words in a fingerprint, and of how many neighbouring fingerprints one is kept: for notices and for whole texts.
NOTICE_PRINTS = (3, 2)
TEXT_PRINTS = (6, 12)
MIN_COVERAGE = 0.8

#: A whole text is looked for where this share of its fingerprints lies.
MIN_PRINTS = 0.1

#: Alignments are numbers made of the matches and two distances of so many bits, nearer ones greater.
BITS = 20
FAR = 1 << BITS

WORD = r"[A-Za-z]+|[0-9]+(?:\.[0-9]+)*"
find_words = re.compile(WORD).findall
word_places = re.compile(WORD).finditer

IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
IDENTIFIER_LINE = "SPDX-License-Identifier:"
identifier_lines = re.compile(rf"{IDENTIFIER_LINE}[\x20\t(]*{IDENTIFIER}(?:[\x20)]+(?:AND|OR|WITH)[\x20(]+{IDENTIFIER})*").finditer
identifiers = re.compile(rf"(WITH[\x20(]+)?({IDENTIFIER})").finditer


def plain(word: str) -> str:
    """One spelling for all: lower case, and versions without a last zero."""
    word = word.lower().removesuffix(".0")
    return SPELLINGS.get(word, word)


def license_texts(folder: str) -> tuple[tuple[str, str], ...]:
    """Whole licenses from the files of a folder, named like ``GPL-2`` or ``Apache-2.0``."""
    files = sorted(f for f in Path(folder).iterdir() if f.is_file() and not f.is_symlink())
    return tuple((re.sub(r"-(\d+)$", r"-\1.0", f.name), f.read_text("utf-8", "replace")) for f in files)


class TemplateIndex:
    """Templates as word numbers, and the words or winnowed fingerprints that lead to them."""

    def __init__(self, notices: tuple[tuple[str, str], ...], texts: tuple[tuple[str, str], ...] = ()):
        templates = (*notices, *texts)
        self.names = [name for name, _ in templates]
        self.known_names = {name.lower(): name for name in self.names}
        self.numbers: dict[str, int] = {}
        self.words = [[self.numbers.setdefault(plain(w), len(self.numbers) + 1) for w in find_words(t)] for _, t in templates]
        self.counts = [Counter(words) for words in self.words]
        versions = {w: n for w, n in self.numbers.items() if w[0].isdigit()}
        self.numbers |= {w + ".0": n for w, n in versions.items()}
        self.numbers |= {other: self.numbers[w] for other, w in SPELLINGS.items() if w in self.numbers}
        families = [{self.numbers[w] for w in family if w in self.numbers} for family in FAMILIES]
        # For each template, the words that tell its family's licenses apart, and those of them that it has.
        others = set(versions.values()) | {self.numbers[w] for w in NAMES if w in self.numbers}
        self.telling = [set().union(*(f | others for f in families if f & set(words))) for words in self.words[: len(notices)]] + [set()] * len(texts)
        self.own = [telling & set(words) for telling, words in zip(self.telling, self.words)]
        self.places: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = {NOTICE_PRINTS: defaultdict(list), TEXT_PRINTS: defaultdict(list)}
        self.word_places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.needed = [1.0] * len(templates)  # hits that make a candidate
        for t, words in enumerate(self.words):
            names = [w for w in words if w in self.own[t] and w not in versions.values()]
            if names:
                self.word_places[names[0]] += [(t, i) for i, w in enumerate(words) if w == names[0]]
                continue
            run, window = size = NOTICE_PRINTS if t < len(notices) else TEXT_PRINTS
            prints = self.prints(np.array(words, np.int64), run)
            mixed = (prints * 0x9E3779B1) % (1 << 31)
            kept = {i + int(np.argmin(mixed[i : i + window])) for i in range(max(1, len(prints) - window + 1) if len(prints) else 0)}
            for i in sorted(kept):
                self.places[size][int(prints[i])].append((t, i))
            if t >= len(notices):
                self.needed[t] = MIN_PRINTS * len(kept)
        self.known = {size: np.array(sorted(places), np.int64) for size, places in self.places.items()}
        self.names_license = np.isin(np.arange(len(self.numbers) + 1), list(self.word_places))
        self.fillers = {self.numbers[w] for w in FILLERS if w in self.numbers}
        naming = [(name, find_words(text.removeprefix(NAMING))) for name, text in notices if text.startswith(NAMING)]
        self.short_names = {self.short(self.numbers[plain(w)] for w in words): name for name, words in naming if len(words) < 10}

    def short(self, words: Iterable[int]) -> tuple[int, ...]:
        return tuple(w for w in words if w not in self.fillers)

    @staticmethod
    def prints(numbers: np.ndarray, run: int) -> np.ndarray:
        """One number for each run of words; -1 where a word is in no template."""
        n = max(0, len(numbers) - run + 1)
        runs, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(run):
            runs = runs * 0x9E3779B97F4A7 + numbers[i : i + n]
            known &= numbers[i : i + n] > 0
        return np.where(known, runs & ((1 << 62) - 1), -1)

    def candidates(self, numbers: np.ndarray, size: tuple[int, int]) -> Iterator[tuple[int, int, int]]:
        """Template, a place in it and the text word that stands there, one for each band of diagonals."""
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        prints = self.prints(numbers, size[0])
        for at in np.flatnonzero(np.isin(prints, self.known[size])).tolist():
            for template, place in self.places[size][int(prints[at])]:
                hits[template].append((at - place, place))
        if size == NOTICE_PRINTS:
            for at in np.flatnonzero(self.names_license[numbers]).tolist():
                for template, place in self.word_places[int(numbers[at])]:
                    hits[template].append((at - place, place))
        for template, diagonals in hits.items():
            diagonals.sort()
            start = 0
            while start < len(diagonals):
                end = bisect_right(diagonals, (diagonals[start][0] + self.band(template), FAR))
                if end - start >= self.needed[template]:
                    # Stray hits lie at the edges of a whole text's band.
                    diagonal, place = diagonals[start if self.needed[template] == 1 else (start + end) // 2]
                    yield template, place, diagonal + place
                start = end

    def band(self, template: int) -> int:
        return max(2, len(self.words[template]) // 8)

    @staticmethod
    def follow(words: list[int], text: np.ndarray, band: int) -> tuple[int, int, int]:
        """Most words in order within the band, as near as possible: how many, and how far they reach in text and words."""
        width, none = 2 * band + 1, FAR * FAR - 1
        there = np.zeros(len(words) + width, np.int64)
        there[band : band + len(text)] = text[: len(words) + width - band]
        reach = (FAR - 2 + band - np.arange(width) << BITS) + FAR - 2
        best = np.full(width + 1, none, np.int64)
        for i, word in enumerate(words):
            # One match more, which now reaches the text word i + offset - band and the template word i.
            matched = ((best[:-1] >> 2 * BITS) + 1 << 2 * BITS) + reach - i * (FAR + 1)
            row = np.maximum(best[1:], np.where(there[i : i + width] == word, matched, none))
            best[:-1] = np.maximum.accumulate(row)
        n, reached = divmod(int(best.max()), FAR * FAR)
        return n, FAR - 1 - reached // FAR, FAR - 1 - reached % FAR

    def align(self, template: int, place: int, at: int, numbers: np.ndarray) -> tuple[int, int, int] | None:
        """Matches of the template around a common word, the first and last text word; None if it is another text.

        Where the template would stand, the text must have just the same telling words.
        """
        words, own, band = self.words[template], self.own[template], 2 * self.band(template)
        low, high = max(0, at - place - band), at + len(words) - place + band
        near = numbers[low:high]
        there = Counter(near.tolist())
        if not own <= there.keys() or sum(min(n, there[w]) for w, n in self.counts[template].items()) < MIN_COVERAGE * len(words):
            return None
        left, before, skipped = self.follow(words[:place][::-1], near[: at - low][::-1], band)
        right, after, reached = self.follow(words[place:], near[at - low :], band)
        if left + right < MIN_COVERAGE * len(words):
            return None
        start, end = at - before - (place - skipped), at + after + (len(words) - place - reached)
        if self.telling[template].intersection(numbers[max(0, start) : end].tolist()) != own:
            return None
        return left + right, at - before, at + after - 1

    def named(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """Licenses in identifier lines, without what they say about later versions."""
        for line in identifier_lines(text):
            for m in identifiers(text, line.start() + len(IDENTIFIER_LINE), line.end()):
                if not m[1] and m[2] not in ("AND", "OR"):
                    name = re.sub(r"(\+|-only|-or-later)$", "", m[2])
                    yield self.known_names.get(name.lower(), name), 1.0, m.start(2), m.end(2)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, share of its template and place of each notice, best ones first, without overlaps."""
        found = list(self.named(text)) if IDENTIFIER_LINE in text else []
        numbers = np.fromiter(map(self.numbers.get, map(str.lower, find_words(text)), repeat(0)), np.int64)
        places: list[tuple[int, int]] = []

        def report(name: str, coverage: float, first: int, last: int) -> bool:
            start, end = places[first][0], places[last][1]
            free = all(end <= s or e <= start for _, _, s, e in found)
            if free:
                found.append((name, coverage, start, end))
            return free

        for size in (TEXT_PRINTS, NOTICE_PRINTS):
            aligned = []
            for template, place, at in self.candidates(numbers, size):
                hit = self.align(template, place, at, numbers)
                if hit:
                    n, first, last = hit
                    aligned.append((n, n / len(self.words[template]), first - last, -first, self.names[template]))
            if aligned and not places:
                places = [m.span() for m in word_places(text)]
            for _, coverage, length, first, name in sorted(aligned, reverse=True):
                first, last = -first, -first - length
                if not report(name, coverage, first, last):
                    continue
                if size == TEXT_PRINTS:
                    numbers[first : last + 1] = 0  # Notices within a whole license belong to it.
                else:
                    for other, first, last in self.names_after(text, numbers, places, last):
                        report(other, 1.0, first, last)
        return found

    def names_after(self, text: str, numbers: np.ndarray, places: list[tuple[int, int]], last: int) -> Iterator[tuple[str, int, int]]:
        """Names of further licenses that follow a notice: license, first and last word."""
        longest = max(map(len, self.short_names), default=0)
        while True:
            first = last + 1
            while first < len(numbers) and numbers[first] in self.fillers:
                first += 1
            if first == len(numbers) or not between_names(text[places[last][1] : places[first][0]]):
                return
            words, hit, at = [], None, first
            while at < len(numbers) and len(words) <= longest and numbers[at]:
                words.append(int(numbers[at]))
                words = list(self.short(words))
                if numbers[at] not in self.fillers and tuple(words) in self.short_names:
                    hit = self.short_names[tuple(words)], first, at
                at += 1
            if not hit:
                return
            yield hit
            last = hit[2]


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: tuple[tuple[str, str], ...] = TEMPLATES, texts: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """One row for each license notice or whole license: the key, license, coverage, and its place in code points.

    ``texts`` are whole licenses, such as :func:`license_texts` reads.

    Texts without a notice, null and empty ones give no row; repeated rows give theirs each time.
    """
    index = TemplateIndex(notices, texts)
    names = [key, "license", "coverage", "start", "end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *hit) for i, t in enumerate(batch.column(1)) for hit in index.scan(t.as_py() or "")]
            at, licenses, coverage, starts, ends = zip(*rows) if rows else [()] * 5
            keys = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, pa.array(licenses, pa.string()), pa.array(coverage, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=names)

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, license string, coverage double, start long, end long"
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
