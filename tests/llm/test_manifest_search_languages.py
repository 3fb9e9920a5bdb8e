"""Manifests, lexical search and language profiles against brute-force versions and known texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from compare import assert_matches_sql
from roastery.llm import jobs, languages, manifest, search

DOC_SCHEMA = "doc_id long, lang string, text string, id string, leaf int, score int, grp int"  # names that clash with results
COLUMNS = ["doc_id", "lang", "text"]


def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], DOC_SCHEMA).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def digest(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the digests to its left and right on every level."""
    paths, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, at in zip(paths, above):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        above = [at // 8 for at in above]
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def checked(rows, found):
    groups = defaultdict(list)
    for row, later in zip(rows, found):
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest(row), digest((row[0], row[1], later)), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf[2] for leaf in sorted(groups[g])]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    for g, over in zip(names, upper):
        for (_, _, leaf, later, name), path in zip(sorted(groups[g]), trees[g][1]):
            folded = later
            for left, right in path + over:
                folded = sha(left + folded + right)
            yield name, leaf, trees[g][0], root, sha("".join(a + b for a, b in path + over)), folded, folded == root


def test_manifest_matches_a_tree_built_by_hand(spark):
    # The altered texts are made up for this test.
    rows = [(n, "one", f"Text {n} é") for n in range(147)] + [(n, None, None if n % 2 else "") for n in range(200, 209)]
    rows += [(n, f"g{n}", "A lone row") for n in range(300, 309)] + [(400, "", "X"), (401, "one", "Twice"), (401, "one", "Twice"), (None, "one", "no id")]
    found = [(text or "x").lower() if name and name % 3 == 0 else text for name, _, text in rows]
    later = {row: text for row, text in zip(rows, found)}
    table = spark.createDataFrame([(*row, later[row]) for row in rows], "doc_id long, lang string, text string, later string").repartition(3)
    got = manifest.check_rows(table, COLUMNS, {"text": "later"}).collect()
    want = list(checked(rows, found))
    assert Counter(map(tuple, got)) == Counter(want)
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_one_row_and_of_repeated_rows(spark):
    lone = manifest.check_rows(docs(spark, [(1, "a", "x")]), COLUMNS, {}).first()
    assert lone.root == lone.subroot == lone.leaf == digest((1, "a", "x")) and lone.proof_sha256 == sha("") and lone.verified
    same = [(7, "a", "x")] * 70
    assert Counter(map(tuple, manifest.check_rows(docs(spark, same), COLUMNS, {}).collect())) == Counter(checked(same, ["x"] * 70))


def ranked(rows, items, k):
    terms = lambda text: re.findall(search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(name, Counter(terms(text))) for name, _, text in rows if terms(text)]
    n_docs, n_terms = len(found), sum(c.total() for _, c in found)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    holders = Counter(t for _, c in found for t in c)
    for item, wanted in asked.items():
        scores = []
        for name, own in found:
            length = 50 + 50 * own.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                for t in wanted & own.keys()
            )
            if score:
                scores.append((-score, name is None, name or 0, name))
        for rank, (score, _, _, name) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1):
            yield item, rank, name, -score


@pytest.mark.parametrize(("hits", "block"), [(1 << 21, 1 << 18), (300, 1 << 18), (50, 40)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, hits, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(20)] + [f"Rare{i}É" for i in range(300)]
    text = lambda n: " ,".join(draw.choices(words, [200] * 20 + [1] * 300, k=n))
    rows = [(n, "x", text(draw.randint(1, 60))) for n in range(400)] + [(n, "x", "w1 Rare7É") for n in range(500, 530)]
    rows += [(600, "x", None), (601, "x", ""), (602, "x", "!?"), (None, "x", "w1 Rare7É"), (603, "x", text(9000)), (604, "x", "w3"), (604, "x", "w3")]
    items = [(n, text(12)) for n in range(15)] + [(20, "w1 rare7É"), (21, None), (22, "unseen"), (23, "w2"), (23, "w3 w3"), (24, "w5 w6"), (24, "w5 w6")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(search.index, "__defaults__", (hits,))
    got = search.search(docs(spark, rows), asked, k=8).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, ranked(rows, items, 8)))


def test_search_equals_plain_joins(spark, small_dir):
    assert_matches_sql(jobs.documents_for_items(spark, small_dir), small_dir, jobs.DOCUMENTS_FOR_ITEMS_SQL)


def test_terms_are_those_of_the_pattern():
    text = "Größe, A1-b\x00c\x7fd «é»  x\x1fy_z 😀"
    assert [t.decode() for t in search.terms_of(text.encode())] == re.findall(search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_languages_of_held_out_documents(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf_dir).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) and len(rows) > 200
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark):
    learnt = docs(spark, [(1, "a", "abab abba bab"), (2, "c", "cdcd dccd dcd"), (3, None, "xyz"), (4, "a", None), (5, "c", "12 !"), (6, "e", "")])
    profiles = languages.fit(learnt)
    assert profiles.languages == ["a", "c"]
    rows = [(1, "c", "ABBA"), (2, "a", "«dcd» 5"), (3, "a", None), (4, "a", ""), (5, "a", "12 !?"), (6, "a", "d"), (7, "a", "ab " * 100_000), (7, "a", "zz")]
    got = Counter((r.id, r.lang_pred) for r in languages.identify(docs(spark, rows), profiles).collect())
    assert got == Counter([(1, "a"), (2, "c"), (3, "und"), (4, "und"), (5, "und"), (6, "c"), (7, "a"), (7, "a")])
    nothing = languages.fit(docs(spark, [(1, None, "abc")]))
    assert languages.identify(docs(spark, rows[:1]), nothing).first()["lang_pred"] == "und"


def test_profiles_rank_by_frequency():
    grams, counts = languages.gram_counts(languages.letters_of("Aa, a!".encode()))
    found = {"".join(chr(int(g) >> s & 0x1FFFFF) for s in (42, 21, 0)).strip("\0"): int(n) for g, n in zip(grams, counts)}
    assert found == {"a": 3, " a": 2, "aa": 1, "a ": 2, " aa": 1, "aa ": 1, " a ": 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC_SCHEMA)
    assert manifest.check_rows(none, COLUMNS, {}).count() == 0
    assert languages.identify(none, languages.fit(none)).count() == 0
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(docs(spark, [(1, "a", "x")]), items.limit(0)).count() == 0
