"""Finding licence notices by the Dice coefficient over word bigrams.

A text is normalised to lower-case words.  Stretches of words whose bigrams
occur in the notices are candidates.  Each is compared as a whole with the
notices whose size still allows the wanted coefficient (with ``a`` and ``b``
bigrams it is at most ``2 min(a, b) / (a + b)``), and so is every window of a
notice's own size within it, so known words around a notice don't hide it.

Of overlapping matches the one counts that shares most bigrams with its notice,
less those that only one side has; then the one with the higher coefficient, then the first in the table.  Null
and empty texts have no licence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.common import numbered

LEAST_DICE = 0.8
#: Foreign words that may stand between two parts of one notice.
GAP = 3
WORD = re.compile(r"\w+")

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)

#: Public licence notices by SPDX identifier, as they are put into works.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def bigrams(words: list[str]) -> Counter[tuple[str, str]]:
    return Counter(zip(words, words[1:]))


class NoticeIndex:
    """The notices, and which of them hold each bigram."""

    def __init__(self, notices: Iterable[tuple[str, str]], least: float = LEAST_DICE):
        self.least = least
        self.notices = [(name, bigrams(WORD.findall(notice.lower()))) for name, notice in notices]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, grams) in enumerate(self.notices):
            for gram in grams:
                self.holders[gram].append(i)

    def matches(self, grams: list[tuple[str, str]]) -> Iterator[tuple[int, float, int, int, int]]:
        """(shared bigrams less those that differ, coefficient, notice, first bigram, end) of the whole stretch and its windows, where they reach the least coefficient."""
        a = len(grams)
        hits = Counter(i for gram in grams for i in self.holders.get(gram, ()))
        for i, most in hits.items():
            notice = self.notices[i][1]
            b = notice.total()
            if 2 * most >= self.least * (a + b):
                shared = (Counter(grams) & notice).total()
                if 2 * shared >= self.least * (a + b):
                    yield 3 * shared - a - b, 2 * shared / (a + b), i, 0, a
            if b < a and most >= self.least * b:
                left, shared = Counter(notice), 0  # what the window still lacks; below 0 for bigrams it has too often
                for end, gram in enumerate(grams, 1):
                    if gram in notice:
                        shared += left[gram] > 0
                        left[gram] -= 1
                    if end > b and (gone := grams[end - b - 1]) in notice:
                        left[gone] += 1
                        shared -= left[gone] > 0
                    if end >= b and shared >= self.least * b:
                        yield 3 * shared - 2 * b, shared / b, i, end - b, end

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first word, end) of each notice in the text, in order."""
        words = WORD.findall(text.lower())
        grams = list(zip(words, words[1:]))
        places = [i for i, gram in enumerate(grams) if gram in self.holders]
        found: set[tuple[int, float, int, int, int]] = set()
        for gap in (1, GAP + 1):
            start = 0
            for k in range(1, len(places) + 1):
                if k == len(places) or places[k] - places[k - 1] > gap:
                    first = places[start]
                    found.update((rank, dice, i, first + a, first + b + 1) for rank, dice, i, a, b in self.matches(grams[first : places[k - 1] + 1]))
                    start = k
        taken: list[tuple[int, int, float, int]] = []
        for _, dice, i, a, b in sorted(found, key=lambda x: (-x[0], -x[1], *x[2:])):
            if all(b <= c or d <= a for c, d, *_ in taken):
                taken.append((a, b, dice, i))
        return [(self.notices[i][0], dice, a, b) for a, b, dice, i in sorted(taken)]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """Per document: ``doc_id``, ``license`` (the best match or null), ``dice`` and all ``notices`` found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(NOTICES if notices is None else notices, least)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))
        for batch in batches:
            found = [index.scan(t) for t in batch.column("text").to_pylist()]
            best = [max(f, key=lambda m: m[1], default=(None, 0.0)) for f in found]
            listed = [[dict(zip(("license", "dice", "first_word", "end_word"), m)) for m in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64()), pa.array(listed, kind)],
                names=["doc_id", "license", "dice", "notices"],
            )

    return numbered(docs).select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, dice double, notices array<struct<license:string,dice:double,first_word:long,end_word:long>>"
    )
