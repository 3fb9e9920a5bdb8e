"""Tokens, files, segmentations, packing and vectors: round trips, laws and brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roastery.llm import embeddings, packing, segments, token_files, tokens

TEXTS = [
    None, "", "Hello, World! it's 42 o'clock...", "ÉTÉ été é İstanbul ΣΑΣ", "a\x1cb c <|endoftext|>", "word " * 9000, "don't) stop).", "日本語 𝄞",
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def whole_ids(folder, text):
    found = Tokenizer.from_file(f"{folder}/word_bpe_49k.json").encode(text or "", add_special_tokens=False).ids
    return np.array([*found, 1], "<u4").tobytes()


def test_words_encode_like_whole_texts(folder):
    path = f"{folder}/word_bpe_49k.json"
    got = list(tokens.encoded([(t or "").encode() for t in TEXTS], path, 1))
    assert got == [whole_ids(folder, t) for t in TEXTS]


def test_any_mix_of_signs_encodes_like_whole_texts(folder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    encoder = tokens.TextEncoder(f"{folder}/word_bpe_49k.json")
    signs = ["'s", "'LL", "a", "B", "É", "ß", "ÿ", "÷", "1", "23", "!", "'", "_", " ", "\n", "\v", "\x00", "\x7f"]
    rare = ["µ", "²", "\x1c", "\x85", "\xa0", "“", "İ", "Σ", "e\u0301", "😀", "的", "</w>", "<|endoftext|>"]
    draw = random.Random(8)
    for n in range(40):
        texts = ["".join(draw.choices(signs + rare * (i % 2), k=draw.randint(0, 12))) for i in range(100)]
        whole = encoder.whole.encode_batch(texts, add_special_tokens=False)
        assert list(encoder.encode(texts)) == [np.array(e.ids, "<u4").tobytes() for e in whole]


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
def test_blocks_return_any_range(n):
    ids = np.random.default_rng(n).integers(0, 50_000, n).astype("<u4")
    ids[::97] = 2**32 - 1
    data = token_files.encode_ids(ids)
    assert (token_files.decode_ids(data) == ids).all()
    assert (token_files.decode_ids(data, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_hold_all_documents_in_order(spark, folder):
    rows = [(10 * n, t) for n, t in enumerate(TEXTS)] + [(5, "x"), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = token_files.read_tokens(token_files.write_tokens(docs, f"{folder}/word_bpe_49k.json", 1)).collect()
    at = 0
    for r, (name, text) in zip(sorted(got, key=lambda r: r.start), sorted(rows, key=lambda r: r[0]), strict=True):
        ids = whole_ids(folder, text)
        assert (r.id, r.start, r.n_tokens, r.ids_crc32) == (name, at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens


def test_packing_fills_sequences_without_gaps(spark, folder):
    rows = [(n, TEXTS[n % len(TEXTS)]) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack(packing.pieces(docs, f"{folder}/word_bpe_49k.json", 1)).collect()
    assert Counter((r.id, r.piece) for r in got).most_common(1)[0][1] == 1
    by_sequence: dict[int, list] = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(by_sequence) <= math.ceil(sum(r.length for r in got) / 4096) + 1


def test_best_fit_keeps_every_constraint():
    lengths = np.random.default_rng(1).integers(1, 90, 500)
    bins, _ = packing.best_fit(lengths, np.array([100.0, 3.0, 6000.0]), np.array([1.0, 0.5, 0.5]))
    for b in set(bins.tolist()):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own**2).sum() <= 6000 or len(own) == 1)


def _all_segmentations(model, text):
    """Every way to cut a word into pieces with its share, by plain recursion."""
    score = {model.model.id_to_piece(int(i)): (int(i), s) for i, s in zip(model.piece_of, model.score_of) if i >= 0}

    def cut(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in score:
                i, own = score[rest[:n]]
                for ids, log in cut(rest[n:]):
                    yield (i, *ids), own + log

    found = {ids: math.exp(log) for ids, log in cut(text)}
    return {ids: p / sum(found.values()) for ids, p in found.items()}


def test_sampled_segmentations_follow_their_shares_without_replacement(folder):
    model = segments.piece_model(f"{folder}/piece_bpe_32k.model")
    word = model.model.normalize("then")
    shares = _all_segmentations(model, word)
    every = model.sample([word], 10_000, [0]).to_pylist()
    assert {tuple(r["ids"]) for r in every} == set(shares) and all(r["inclusion"] == 1.0 for r in every)
    assert all(math.isclose(math.exp(r["log_prob"]), shares[tuple(r["ids"])], rel_tol=1e-9) for r in every)
    n = 20_000
    drawn = model.sample([word] * n, 2, list(range(n))).to_pydict()
    ids = list(map(tuple, drawn["ids"]))
    pairs = Counter(zip(ids[::2], ids[1::2], strict=True))
    assert drawn["row"] == [i for i in range(n) for _ in range(2)]
    for a, b in pairs:
        assert a != b
    for a, p in shares.items():
        for b, q in shares.items():
            if a != b:
                want = p * q / (1 - p)
                assert abs(pairs[a, b] / n - want) < 5 * math.sqrt(want / n) + 1e-3
    # Each segmentation counts as often as it exists when weighted by its chance to be sampled.
    for a, p in shares.items():
        if p > 0.02:
            weights = [p / chance for own, chance in zip(ids, drawn["inclusion"], strict=True) if own == a]
            assert abs(sum(weights) / n - p) < 0.1 * p + 0.005


def test_segmentations_decode_and_do_not_depend_on_their_neighbours(folder):
    path = f"{folder}/piece_bpe_32k.model"
    model = segments.piece_model(path)
    texts = ["Hello  wörld €𝄞\n", "", "a", " ", "x" * 3000, "then in " * 400, "then in"]
    normal = [model.model.normalize(t) for t in texts]
    together = model.sample(normal, 3, list(range(len(texts)))).to_pylist()
    for n, text in enumerate(texts):
        own = [{**r, "row": 0} for r in together if r["row"] == n]
        alone = model.sample([normal[n]], 3, [n]).to_pylist()
        assert [r["ids"] for r in own] == [r["ids"] for r in alone]
        assert len({tuple(r["ids"]) for r in own}) == len(own)
        assert all(segments.decode(r["ids"], path) == text for r in own)
    assert [r for r in together if r["row"] == 1] == [{"row": 1, "sample": 0, "ids": [], "log_prob": 0.0, "inclusion": 1.0}]


def test_words_are_worked_out_once_and_draws_do_not_depend_on_what_is_remembered(folder, monkeypatch):
    model = segments.PieceModel(f"{folder}/piece_bpe_32k.model")
    texts = [model.model.normalize(t) for t in ["then in the end " * 40, "€𝄞 then  ends", "", "in the end"]]
    first = model.sample(texts, 3, [1, 2, 3, 4]).to_pylist()
    known = model.words.n_chars
    assert known == sum(map(len, model.words.known)) < 40
    assert model.sample(texts, 3, [1, 2, 3, 4]).to_pylist() == first
    assert model.words.n_chars == known
    monkeypatch.setattr(segments, "REMEMBERED_CHARS", 5)
    for n, text in enumerate(texts):
        again = model.sample([text], 3, [n + 1]).to_pylist()
        assert [r["ids"] for r in again] == [r["ids"] for r in first if r["row"] == n]


def test_words_that_return_stay_remembered_when_others_are_forgotten(folder, monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_CHARS", 20)
    model = segments.PieceModel(f"{folder}/piece_bpe_32k.model")
    texts = [model.model.normalize(t) for t in ["then in", "then", "the end€\n", "wörld of ends", "then in"]]
    got = [model.sample([text], 3, [7]).to_pylist() for text in texts]
    assert "▁then" in model.words.known and "▁the" not in model.words.known
    assert model.words.n_chars == sum(map(len, model.words.known)) <= 20
    fresh = segments.PieceModel(f"{folder}/piece_bpe_32k.model")
    assert got == [fresh.sample([text], 3, [7]).to_pylist() for text in texts]


def test_sampled_segmentations_of_a_table(spark, folder):
    path = f"{folder}/piece_bpe_32k.model"
    rows = [(1, "then in", "x"), (1, "then in", "y"), (None, None, "z"), (2, "", None), (3, "wörld " * 50, "")]
    table = spark.createDataFrame(rows, "key long, text string, sample string").repartition(3)
    got = segments.sampled_segmentations(table, path, 3, ("key",)).collect()
    count = Counter(r.key for r in got)
    assert count == {1: 6, None: 1, 2: 1, 3: 3}
    assert len({(r.sample, tuple(r.ids)) for r in got if r.key == 1}) == 3
    assert all(segments.decode(r.ids, path) == "wörld " * 50 for r in got if r.key == 3)
    assert all(r.restored for r in got)
    assert segments.sampled_segmentations(table.limit(0), path, 3, ("key",)).count() == 0


def test_very_long_texts_are_restored(spark, folder):
    path = f"{folder}/piece_bpe_32k.model"
    long = "Käse 𝄞 und\tBrot\n" * 20_000
    table = spark.createDataFrame([(1, long), (2, "x"), (3, "\x00a▁b\ufffd"), (4, "  "), (5, "<0x41> <s>")], "key long, text string").coalesce(1)
    got = segments.sampled_segmentations(table, path, 2, ("key",)).collect()
    assert {r.key for r in got} == {1, 2, 3, 4, 5} and all(r.restored for r in got)
    model = segments.piece_model(path)
    wrong = model.join(pa.array([[*got[0].ids[:-1]]], pa.list_(pa.int32())))[0].as_py()
    assert wrong != model.model.normalize(long).encode()


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(30, 8))
    vectors = [(base[n % 30] + draw.normal(size=8) * 0.25).tolist() for n in range(150)] + [[1.0] * 8] * 20
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    rows = list(enumerate(vectors)) + [(1000 + n, v) for n, v in enumerate(odd)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[near[i]].min() for i in range(len(x))])
    want = {(i, int(near[i].sum()) - 1, int(label[i])) for i in range(len(x))} | {(1000 + n, 0, 1000 + n) for n in range(len(odd))}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = embeddings.near_vectors(table).collect()
    assert {(r.id, r.n_links, r.component_id) for r in got} == want and len(got) == len(rows)
    assert embeddings.near_vectors(table.limit(0)).count() == 0
