"""Toxic texts, found by how well two zstandard dictionaries compress them."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored, utf8_texts

#: Labelled texts of each class that the model is fitted on; each is read whole.
SAMPLE_TEXTS = 2000
#: A window is the beginning of one word. All have the same length in bytes, so that a match in part
#: saves less than any whole one; shorter words are filled with spaces.
STEM = 5
#: After each letter stands a sign for its place, so that letters match in the same place only.
PLACES = bytes(range(1, 1 + STEM))
#: A window is written so often that its own cost outweighs the frame's.
REPEATS = 3
PADDING = b" " * 8
#: Levels of the share of hits: none, then by powers of two of hits in a thousand words.
LEVELS = 7
#: Words added to a text's own, so that one hit in a very short text is not a high share.
PRIOR_WORDS = 100
REMEMBERED_WORDS = 400_000
#: A beginning that matches but for its last letter saves fewer bytes than this.
WHOLE_MATCH = 8
#: Toxic texts hold a word of the toxic dictionary so many times as often as ordinary ones.
LEAST_RATIO = 6

MARKS = b".,;:!?()[]{}'\"*_-"


@dataclass
class ToxicityModel:
    """Two dictionaries, the saving in bytes that makes a window a hit, and the score by level of hits."""

    toxic: bytes = b""
    ordinary: bytes = b""
    threshold: int = 1
    scores: list[float] = field(default_factory=lambda: [0.0] * LEVELS)

    def savings(self) -> Savings:
        return Savings(self)


class Savings(dict):
    """Bytes by which the toxic dictionary compresses a word better than the ordinary one."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        window = (b" " + placed(stem(word.strip(MARKS)))) * REPEATS + PADDING
        saved = self[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return saved


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content or PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=5, search_log=7, hash_log=12, chain_log=12, window_log=14,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def stem(word: bytes) -> bytes:
    """The word's beginning."""
    return word[:STEM].ljust(STEM)


def placed(beginning: bytes) -> bytes:
    return b"".join(bytes(pair) for pair in zip(beginning, PLACES))


def level(hits: int, n_words: int) -> int:
    """How dense the hits are in a text of so many words."""
    return 0 if not hits else min(LEVELS - 1, 1 + int(math.log2(1 + 1000 * hits / (n_words + PRIOR_WORDS))))


def telling_stems(toxic: list[list[bytes]], ordinary: list[list[bytes]], per_text: int = 3, most: int = 200) -> list[bytes]:
    """Beginnings of words that mark toxic texts, the most telling first.

    Each is chosen for how many toxic texts it marks that have fewer than ``per_text`` marks yet,
    weighted by how much more often a toxic text holds it than an ordinary one.
    """
    texts: dict[bytes, set[int]] = {}
    for i, own in enumerate(toxic):
        for beginning in set(map(stem, own)):
            texts.setdefault(beginning, set()).add(i)
    least = max(3, len(toxic) // 50)
    texts = {beginning: found for beginning, found in texts.items() if len(found) >= least}
    counts = [Counter(beginning for own in group for beginning in map(stem, own) if beginning in texts) for group in (toxic, ordinary)]
    weight = {}
    for beginning, found in texts.items():
        ratio = (counts[0][beginning] / len(toxic)) / ((counts[1][beginning] + 0.5) / max(1, len(ordinary)))
        if ratio > LEAST_RATIO and len(found) * math.log(ratio) > 20:
            weight[beginning] = math.log(ratio)
    missing, chosen = [per_text] * len(toxic), []
    while weight and len(chosen) < most:
        gain = {beginning: w * sum(missing[i] > 0 for i in texts[beginning]) for beginning, w in weight.items()}
        best = max(gain, key=lambda beginning: (gain[beginning], beginning))
        if gain[best] < least * weight[best]:
            break
        chosen.append(best)
        for i in texts[best]:
            missing[i] -= 1
        del weight[best]
    return chosen


def fit(toxic: list[bytes], ordinary: list[bytes], toxic_share: float) -> ToxicityModel:
    """Train both dictionaries on three quarters of the texts and calibrate on the rest.

    The threshold is the saving that best separates the held-back texts; a score is the share of
    toxic texts among those at the same level, at the classes' true proportion ``toxic_share``.
    """
    if not toxic or not ordinary:
        return ToxicityModel(scores=[toxic_share] * LEVELS)
    split = lambda texts: ([t for i, t in enumerate(texts) if i % 4], texts[::4])
    (train_toxic, test_toxic), (train_ordinary, test_ordinary) = split(toxic), split(ordinary)
    stripped = lambda texts: [[w.strip(MARKS) for w in words(t)] for t in texts]
    stems = telling_stems(stripped(train_toxic), stripped(train_ordinary))
    # zstandard does not search the ends of a dictionary, and finds its last part cheapest.
    content = PADDING + b" " + b" ".join(map(placed, stems[::-1])) + b" " + 2 * PADDING
    model = ToxicityModel(content, _ordinary_content(train_ordinary, len(content), {beginning[:2] for beginning in stems}))
    savings = model.savings()
    best = -math.inf
    for threshold in range(WHOLE_MATCH, 13):
        counts = [
            Counter(level(sum(savings[w] >= threshold for w in own), len(own)) for own in map(words, texts))
            for texts in (test_toxic, test_ordinary)
        ]
        # Share of each class at each level, smoothed.
        shares = [[(c[at] + 0.1) / (sum(c.values()) + 0.1 * LEVELS) for at in range(LEVELS)] for c in counts]
        scores, fit_of = [], 0.0
        for a, b in zip(*shares):
            p = toxic_share * a / (toxic_share * a + (1 - toxic_share) * b)
            scores.append(max([p, *scores[-1:]]))  # more hits never score less
            p = min(max(scores[-1], 1e-6), 1 - 1e-6)
            fit_of += toxic_share * a * math.log(p) + (1 - toxic_share) * b * math.log(1 - p)
        if fit_of > best:
            best, model.threshold, model.scores = fit_of, threshold, scores
    return model


def _ordinary_content(texts: list[bytes], size: int, left_out: set[bytes]) -> bytes:
    """The most useful part of a dictionary trained on ordinary texts, as long as the toxic one.

    Words that begin with two letters in ``left_out`` are not trained on: the ordinary dictionary
    would match parts of toxic words and hide what the toxic one saves.
    """
    parts = []
    for text in texts:
        beginnings = (stem(w.strip(MARKS)) for w in words(text))
        joined = b" ".join(placed(own) for own in beginnings if own[:2] not in left_out)
        parts += [joined[i : i + 512] for i in range(0, len(joined), 512)]
    try:
        trained = zstandard.train_dictionary(max(4096, 2 * size), parts).as_bytes()
    except zstandard.ZstdError:  # too few or too short texts to train on
        trained = b" ".join(parts)
    return trained[-size:].rjust(size) + 2 * PADDING


def fit_from(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> ToxicityModel:
    """Fit on a bounded sample (``SAMPLE_TEXTS`` of each class) of the documents labelled 0 or 1.

    Documents with another or no label, or no id, are left out. The sample is drawn by hash of the
    text, so it does not depend on order; a text that occurs often is drawn once. Without documents
    of both classes every text scores the share of toxic ones.

    Only ids and hashes are joined with the labels. Texts leave their tasks once they are drawn.
    """
    text = F.coalesce(text_col, F.lit(""))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("h")).join(known, "id")
    distinct = stored(rows.groupBy("label", "h").agg(F.count("*").alias("n"), F.min("id").alias("id")), "toxicity_sample")
    totals = {r.label: r.n for r in distinct.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    drawn = {label: distinct.where(F.col("label") == label).orderBy("h").limit(SAMPLE_TEXTS).collect() for label in (0, 1)}
    chosen = [r for found in drawn.values() for r in found]
    texts = (
        docs.where(F.col(id_col).isin([r.id for r in chosen]))
        .select(F.xxhash64(text).alias("h"), text.alias("text"))
        .where(F.col("h").isin([r.h for r in chosen]))
        .dropDuplicates(["h"])
    )
    by_hash = {r.h: r.text.encode() for r in texts.collect()}
    toxic, ordinary = ([by_hash[r.h] for r in sorted(drawn[label], key=lambda r: r.h)] for label in (1, 0))
    return fit(toxic, ordinary, totals.get(1, 0) / max(1, sum(totals.values())))


def score(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``id``, ``score`` (0 to 1), ``hits`` and the ``carry`` columns of each row.

    The whole text counts; a null or empty one has no hits.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings, least = model.savings(), model.threshold
        for batch in batches:
            hits, scores = [], []
            for own in map(words, utf8_texts(batch.column(1))):
                hits.append(sum([savings[w] >= least for w in own]))
                scores.append(model.scores[level(hits[-1], len(own))])
            made = [pa.array(scores, pa.float64()), pa.array(hits, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made, *batch.columns[2:]], ["id", "score", "hits", *carry])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *carry)
    handed_on = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return rows.mapInArrow(of_batches, "id long, score double, hits long" + handed_on)
