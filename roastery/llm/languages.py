"""Language of a text by the rank order of its n-grams.

Each language's profile lists its most frequent n-grams of one to three letters. A text is compared
with a profile by how far its own most frequent n-grams are out of place there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import utf8_texts

#: N-grams in a profile; one that is missing there counts as so far out of place.
PLACES = 400
#: Code points fit in so many bits, so that three of them make one 64-bit number.
BITS = 21
SPACE = ord(" ")
#: Code points whose n-grams are counted at once in training.
COUNTED_TOGETHER = 1 << 21
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it isn't a letter."""
    letters = (chr(i) for i in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in letters], np.int64)


def letters_of(text: bytes) -> np.ndarray:
    """The words of a UTF-8 text as code points, with one space before, between and after them."""
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    folded = np.concatenate(([SPACE], _folded()[points], [SPACE]))
    gap = folded == SPACE
    return folded[np.concatenate(([True], ~(gap[1:] & gap[:-1])))]


def gram_counts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of one to three signs, as a number, and how often it occurs; none spans two words."""
    inner = letters != SPACE
    pairs = letters[:-1] << BITS | letters[1:]
    triples = (pairs[:-1] << BITS | letters[2:])[inner[1:-1]]
    return np.unique(np.concatenate((letters[inner], pairs, triples)), return_counts=True)


@dataclass
class LanguageProfiles:
    """The n-grams of all profiles in ascending order, and the place of each in every language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    def nearest(self, text: bytes) -> tuple[str, float]:
        """The language whose profile is nearest, and by which share it is nearer than the next one."""
        letters = letters_of(text)
        if len(letters) < 3 or not self.languages:
            return UNKNOWN, 0.0
        grams, counts = gram_counts(letters)
        own = grams[np.argsort(-counts, kind="stable")[:PLACES]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        place = np.where((self.grams[at] == own)[:, None], self.places[at], PLACES)
        out_of_place = np.where(place == PLACES, PLACES, np.abs(place - np.arange(len(own))[:, None])).sum(axis=0)
        order = np.argsort(out_of_place, kind="stable")
        first = out_of_place[order[0]]
        second = out_of_place[order[1]] if len(order) > 1 else PLACES * len(own)
        return self.languages[order[0]], float(1 - first / second) if second else 0.0


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of all languages in ``lang_col``, from the whole texts of all rows.

    Rows without a language are left out; null texts and texts without letters add nothing. N-grams
    of equal frequency are ordered by their code points. N-grams are counted in the tasks and summed;
    only the profiles, ``PLACES`` rows for each language, reach the Spark driver.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            del sizes[lang]
            grams, n = gram_counts(np.concatenate(waiting.pop(lang)))
            inner = grams != (SPACE << BITS | SPACE)  # where two texts meet
            grams, n = grams[inner], n[inner]
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                letters = letters_of(text)
                waiting.setdefault(lang, []).append(letters)
                sizes[lang] = sizes.get(lang, 0) + len(letters)
                if sizes[lang] >= COUNTED_TOGETHER:
                    yield counted(lang)
            if len(waiting) > 100:  # many languages: keep the memory of a task bounded
                yield from map(counted, list(waiting))
        yield from map(counted, list(waiting))

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles = found.withColumn("place", place).where(F.col("place") <= PLACES).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in profiles})
    grams = np.unique(np.array([r.gram for r in profiles], np.int64))
    places = np.full((len(grams), len(languages)), PLACES)
    if profiles:
        column = {lang: i for i, lang in enumerate(languages)}
        places[np.searchsorted(grams, [r.gram for r in profiles]), [column[r.lang] for r in profiles]] = [r.place - 1 for r in profiles]
    return LanguageProfiles(languages, grams, places)


def identify(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``lang_pred`` and ``score`` (0 to 1).

    The whole text counts. The score is the share by which the language found is nearer than the
    next one. A text that is null or has no letter is ``und`` with a score of 0, as is every text when
    no language was learnt; of languages equally near, the first by name is taken.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text) for text in utf8_texts(batch.column(1))]
            made = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "id long, lang_pred string, score double")
