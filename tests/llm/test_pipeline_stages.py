"""What single stages of the corpus pipeline keep."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    rows = [
        (1, "a b", "x"), (1, "a b", "x"), (2, "ab", "y"), (1, "other", "o"), (7, "q ", "l"), (None, "q", "z"),
        (None, "only", "u"), (None, "only", "u"), (5, "", "e"), (None, None, "n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a b", "x"), (1, "other", "o"), (7, "q ", "l"), (None, "only", "u"), (5, "", "e")], key=str
    )
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_of_over_50_words_are_cut(spark):
    # Made-up words; no two texts share more than what is planted.
    draw = random.Random(5)

    def prose(n, letters):
        return " ".join("".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(*letters))) for _ in range(n))

    usual, short, fifty, unbroken = prose(51, (3, 7)), prose(51, (1, 2)), prose(50, (3, 7)), prose(1, (400, 400))
    assert max(map(len, (usual, short, fifty))) < 400
    planted = {"usual": usual, "short": short, "fifty": fifty, "unbroken": unbroken}
    own = {(name, n): (prose(90, (3, 7)) + "; X", "Z ;" + prose(90, (3, 7))) for name in planted for n in (1, 2)}
    ends = {1: "\n1 ", 2: " 2 "}
    texts = [(f"{a}{n} {planted[name]}{ends[n]}{b}", a, b, name, n) for (name, n), (a, b) in own.items()]
    texts += [(prose(200, (3, 7)), "", "", "clean", 1), (usual.replace(" ", "\n"), "", "", "wrapped", 1)]
    docs = spark.createDataFrame([(i, t[0], len(t[0])) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs.repartition(3), "").collect()}
    for i, (text, a, b, name, n) in enumerate(texts):
        want = text if name in ("fifty", "clean") else a + str(n) + f"{n} " + b if name != "wrapped" else ""
        assert "".join(got[i].text.split()) == "".join(want.split()), name
        assert got[i].n_chars == len(got[i].text)
