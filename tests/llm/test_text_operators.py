"""Each text operator against a brute-force version, on small rows with nulls, repeats and ties."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from roastery.llm import exact, licences, shards, simhash, substrings, toxicity

DOC_SCHEMA = "doc_id long, text string, id long, kept string, size int"  # names that clash with results


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x", 1) for i, t in rows], DOC_SCHEMA).repartition(3)


def print_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(1)
    words = [f"w{i}É" for i in range(90)]
    base = [" ".join(draw.choices(words, k=150)) for _ in range(12)]
    rows = [(n, b) for n, b in enumerate(base)] + [(100 + n, base[n % 12].upper() + " w1É" * (n % 4)) for n in range(40)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (203, "one"), (None, base[0])]
    prints = [print_of(t) for _, t in rows]
    component = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    smallest = {c: min(i for (i, _), own in zip(rows, component) if own == c and i is not None) for c in set(component)}
    want = Counter((i, f"{p:016x}", smallest[c]) for (i, _), p, c in zip(rows, prints, component))
    got = simhash.near_duplicates(docs(spark, rows)).collect()
    assert Counter((r.id, r.fingerprint, r.component_id) for r in got) == want
    assert len(set(component)) < len(rows) - 10


def test_exact_copies_keep_the_longest_then_the_smallest_id(spark):
    rows = [(5, "a b"), (4, "ab"), (9, "a  b"), (8, "a\t\nb"), (1, None), (2, ""), (3, " "), (6, "c"), (6, "c")]
    got = {(r.id, r.keep_id, r.group_size, r.kept) for r in exact.exact_copies(docs(spark, rows)).collect()}
    assert got == {
        (5, 8, 4, False), (4, 8, 4, False), (9, 8, 4, False), (8, 8, 4, True),
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (6, 6, 2, True),
    }


def without_repeats(rows, n):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i : i + n] for t in texts for i in range(len(t) - n + 1))
    for (name, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - n + 1):
            if count[text[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield name, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("sorted_runs", [20_000, 1])
def test_repeats_match_a_count_of_all_strings(spark, monkeypatch, sorted_runs):
    monkeypatch.setattr(substrings, "SORTED_RUNS", sorted_runs)
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 9))) for _ in range(200)]
    passages = [" ".join(draw.choices(words, k=draw.randint(60, 140))) for _ in range(8)]
    rows = []
    for n in range(60):
        text = ""
        for _ in range(draw.randint(0, 4)):
            passage, at = draw.choice(passages), draw.randint(0, 150)
            text += passage[at : at + draw.randint(100, 900)] if draw.random() < 0.5 else " ".join(draw.choices(words, k=40))
        rows.append((n, text))
    rows += [(200, "ab" * 700), (201, "x" * 1200), (202, "ab" * 300 + "c"), (203, rows[3][1]), (203, rows[3][1]), (None, None)]
    got = substrings.remove_repeats(docs(spark, rows)).collect()
    found = Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got)
    assert found == Counter(without_repeats(rows, 400))


def test_suffix_order_is_that_of_the_texts():
    draw = random.Random(3)
    texts = [b"p" * 120 + bytes(draw.choices(b"ab", k=draw.randint(0, 60))) for _ in range(300)]
    assert [texts[i] for i in substrings.suffix_order(texts)] == sorted(texts)


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(n, "é" * (n % 50)) for n in range(2000)] + [(None, None), (7, "x"), (7, "x")]
    got = sorted(shards.byte_shards(docs(spark, rows), 16).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.id or -1 for r in got] == sorted(r.id or -1 for r in got) and len(got) == len(rows)
    total = Counter()
    for r in got:
        total[r.shard] += r.size
    assert sorted(total) == list(range(16)) and max(total.values()) - min(total.values()) <= 2 * 101
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(16))


def test_toxicity_finds_held_out_insults(spark):
    # Made-up words stand for insults and for ordinary text.
    draw = random.Random(4)
    plain = ["".join(draw.choices("abdeilnorst", k=draw.randint(3, 9))) for _ in range(900)]
    insults = ["zquarg", "vlumpfo", "kex"]
    texts = [(" ".join(draw.choices(plain, k=80) + draw.choices(insults, k=3) * (n % 5 == 0)), int(n % 5 == 0)) for n in range(900)]
    known = [(i, *row) for i, row in enumerate([*texts[:600], (None, 0), ("x", None)])]
    labelled = spark.createDataFrame(known, "doc_id long, text string, label int")
    model = toxicity.fit_from(labelled.drop("label"), labelled.drop("text"))
    rows = [(n, t) for n, (t, _) in enumerate(texts[600:])] + [(900, None), (901, "")]
    got = {r.id: r.score for r in toxicity.score(docs(spark, rows), model).collect()}
    right = sum((got[n] >= 0.3) == bool(y) for n, (_, y) in enumerate(texts[600:]))
    assert right >= 285 and got[900] == got[901] < 0.3


def test_toxicity_is_learnt_from_the_ends_of_long_texts(spark):
    # Made-up words stand for insults and for ordinary text.
    draw = random.Random(6)
    plain = ["".join(draw.choices("abdeilnorst", k=draw.randint(3, 9))) for _ in range(300)]
    insults = ["zquarg", "vlumpfo", "kexxit"]
    opening = " ".join(plain) * 12
    assert len(opening) > 20_000
    texts = [(n, opening + " " + " ".join(draw.choices(insults if n % 4 == 0 else plain, k=90)), int(n % 4 == 0)) for n in range(240)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = toxicity.fit_from(labelled.drop("label"), labelled.drop("text"))
    rows = [(1, " ".join(plain[:80])), (2, opening + " zquarg vlumpfo kexxit" * 30)]
    got = {r.id: r.score for r in toxicity.score(docs(spark, rows), model).collect()}
    assert got[1] < 0.3 <= got[2]


def test_licence_notices_by_line_and_paragraph(spark):
    rows = [(1, "Intro\nReleased under the MIT licence.\nReleased under the MIT License\n\nend"), (2, None), (3, "Apache helicopter license")]
    rows += [(4, "\nThis work is licensed under the\nGNU General Public License, version 3.\n\n")]
    got = {(r.id, r.licence, round(r.dice, 2), r.first_line, r.n_lines) for r in licences.licence_notices(docs(spark, rows)).collect()}
    assert got == {(1, "MIT", 1.0, 2, 1), (4, "GPL-3.0", 1.0, 1, 2)}


GNU = "free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("This project is licensed under the MIT License.", "MIT"),
        ("Foo is released under the MIT License.", "MIT"),
        ("word " * 500 + "and it is released under the\nMIT License. " + "word " * 500, "MIT"),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:", "BSD"),
        ("Foo. This program is " + GNU.format("General Public License", 2) + " More.", "GPL-2.0"),
        ("Foo. This program is " + GNU.format("General Public License", 3) + " More.", "GPL-3.0"),
        ("This program is " + GNU.format("Affero General Public License", 3), "AGPL-3.0"),
        ("This library is " + GNU.format("Lesser General Public License", 2.1), "LGPL-2.1"),
        ("This library is " + GNU.format("Lesser General Public License", 3), "LGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution 3.0 International License.", None),
        ("They were released under the terms of a licence to fish.", None),
    ],
)
def test_licence_notices_inside_longer_texts(text, licence):
    known = licences.LicenceTemplates(licences.TEMPLATES, 0.8)
    assert [name for *_, name in known.scan(text.encode())] == ([licence] if licence else [])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert exact.exact_copies(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert shards.byte_shards(none, 16).count() == 0
    assert licences.licence_notices(none).count() == 0
    model = toxicity.fit_from(none, spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.score(none, model).count() == 0
