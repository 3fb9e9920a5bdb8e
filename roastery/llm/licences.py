"""Licence notices in texts, by Dice coefficient with known templates."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import utf8_texts

#: Notices by which texts commonly name their licence: identifier and wording.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "This work has been dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
]

#: ASCII letters in lower case, digits as they are, other ASCII as a space; further bytes stay.
NORMALISED = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

Bigrams = frozenset[tuple[bytes, bytes]]


def bigrams(words: list[bytes]) -> Bigrams:
    """Distinct pairs of neighbouring words; the text's bounds count as words, so order and ends tell."""
    return frozenset(zip([b"", *words], [*words, b""]))


#: Words that make another licence of an otherwise equal notice, as version numbers do.
VARIANTS = frozenset(b"affero lesser noncommercial noderivatives noderivs sharealike nc nd sa".split())
#: Words found in most texts; pairs without them are looked for first.
COMMON = frozenset(b"a any and are as at be by can for from in is it its may of or that the this to under with work you".split())


class Template:
    """A notice's pairs of words, and what a text must hold to be compared with it."""

    def __init__(self, name: str, text: str, ratio: float):
        words = text.encode().translate(NORMALISED).split()
        self.name, self.pairs = name, bigrams(words)
        self.marks = frozenset(w for w in words if w in VARIANTS or w.isdigit() and w != b"0")
        self.least = len(self.pairs) * ratio - 1e-9
        self.reach = int(len(self.pairs) / ratio) + 1
        # A similar text lacks so few pairs that it has one of any larger number of them.
        inner = sorted(set(zip(words, words[1:])), key=lambda p: (sum(w in COMMON for w in p), -len(p[0] + p[1]), p))
        n_keys = int(len(self.pairs) - self.least) + 1
        self.keys = inner[:n_keys] if len(inner) >= n_keys else sorted(set(words))


class LicenceTemplates:
    """Templates by the pairs of words that lead to them, so that most texts are compared with none."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        # Dice d needs d / (2 - d) of the other's size, at least.
        self.by_key: dict[bytes | tuple[bytes, bytes], list[Template]] = {}
        for name, text in templates:
            template = Template(name, text, least / (2 - least))
            for key in template.keys:
                self.by_key.setdefault(key, []).append(template)
        self.keys = frozenset(self.by_key)

    def windows(self, words: list[bytes], template: Template, low: int, high: int) -> Iterator[tuple[float, float, int, int, str]]:
        """From each word between the bounds on, the most similar window: weight, coefficient, bounds, name."""
        own, size = template.pairs, len(template.pairs)
        if len(own.intersection(zip(words[low:high], words[low + 1 : high]))) + 2 < template.least:
            return
        for first in range(low, high):
            opening = (b"", words[first]) in own
            if not opening and (first + 1 == high or (words[first], words[first + 1]) not in own):
                continue
            seen, shared, top = set(), int(opening), (0.0, 0, 0)
            for last in range(first, min(first + template.reach, high)):
                if last > first and (pair := (words[last - 1], words[last])) not in seen:
                    seen.add(pair)
                    shared += pair in own
                same = shared + ((words[last], b"") in own)
                top = max(top, (2 * same / (len(seen) + 2 + size), same, last + 1))
            dice, same, end = top
            if dice >= self.least:
                held = frozenset(words[first:end])
                if template.marks <= held and held & VARIANTS <= template.marks:
                    yield dice * same, dice, first, end, template.name

    def notices(self, words: list[bytes]) -> list[tuple[int, int, float, str]]:
        """First word, end, coefficient and name of each notice; of those that overlap, the one that says most."""
        if self.keys.isdisjoint(zip(words, words[1:])) and self.keys.isdisjoint(words):
            return []
        near: dict[Template, list[list[int]]] = {}
        for at, keys in enumerate(zip(words, zip(words, [*words[1:], b""]))):
            for template in (t for key in keys for t in self.by_key.get(key, ())):
                ranges = near.setdefault(template, [])
                low, high = max(0, at - template.reach), min(len(words), at + template.reach + 1)
                if ranges and low <= ranges[-1][1]:
                    ranges[-1][1] = high
                else:
                    ranges.append([low, high])
        found = [w for template, ranges in near.items() for low, high in ranges for w in self.windows(words, template, low, high)]
        taken, kept = bytearray(len(words)), []
        for _, dice, first, end, name in sorted(found, key=lambda w: (-w[0], w[2:])):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                kept.append((first, end, dice, name))
        return sorted(kept)

    def scan(self, text: bytes) -> Iterator[tuple[int, int, float, str]]:
        """First line, number of lines, coefficient and name of each notice, anywhere in a paragraph."""
        words: list[bytes] = []
        begins: list[int] = []
        for at, line in enumerate([*text.translate(LINES).split(b"\n"), b""]):
            if own := line.split():
                begins.append(len(words))
                words += own
            elif words:
                for first, end, dice, name in self.notices(words):
                    top, bottom = bisect_right(begins, first), bisect_right(begins, end - 1)
                    yield at - len(begins) + top - 1, bottom - top + 1, dice, name
                words, begins = [], []


#: As above, with line breaks kept.
LINES = NORMALISED[:10] + b"\n" + NORMALISED[11:]


def licence_notices(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per licence notice: ``id``, ``licence``, ``dice``, ``first_line`` (from 0), ``n_lines``.

    Every stretch of words in a paragraph is compared, within a line or over several, after case and
    punctuation are removed. Version numbers must agree. A text without notices, a null or an empty one gives no row; repeated rows repeat theirs.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenceTemplates(templates, least)
        for batch in batches:
            rows = [
                (name, licence, dice, line, n)
                for name, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)))
                for line, n, dice, licence in known.scan(text)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["id", "licence", "dice", "first_line", "n_lines"]
    types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "id long, licence string, dice double, first_line int, n_lines int")
