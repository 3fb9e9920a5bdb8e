"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Letters that NFC and lower-casing treat one by one, then marks that always form a piece of their own.
WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?)]*)")
#: A text without these signs is cut into pieces as the tokenizer does it, once it is in lower case.
UNUSUAL = re.compile(r"[^\x00-\x1b\x20-\x7fÀ-ÖØ-öø-ÿ]")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\r0-9a-zß-öø-ÿ]+")
#: Python splits at these, the tokenizer's white space does not include them.
NOT_WHITE_SPACE = "\x1c\x1d\x1e\x1f"
#: Words that a Python worker remembers; once it knows so many, it forgets those not met since it last did.
REMEMBERED_WORDS = 250_000
#: Texts of so many bytes in all are taken together, so that new words are learnt in few calls.
TAKEN_TOGETHER = 1 << 20
ID_BYTES = 4


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Where the tokenizer drops white space and marks the ends of words, words are independent of each
    other: each distinct one is encoded once and remembered. Texts with signs beyond Western European
    letters are cut at white space only. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self.by_word = _drops_white_space(config)
        self.special = [token["content"] for token in config.get("added_tokens") or []]
        self.chunks = Remembered()
        self.words = Remembered()
        if self.by_word:
            self.bare = Tokenizer(self.whole.model)
            self.bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            suffix = config["model"]["end_of_word_suffix"]
            self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
            self.ends_word[[i for piece, i in self.whole.get_vocab().items() if piece.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; the words of all texts are learnt first."""
        if not self.by_word:
            yield from self._whole(texts)
            return
        self.words.forget()
        self.chunks.forget()
        pieces = [PIECES.findall(text.lower()) if self._is_plain(text) else None for text in texts]
        self._learn_words(set().union(*filter(None, pieces)))
        chunks = [
            text.split() if own is None and not any(c in text for c in NOT_WHITE_SPACE) else None for text, own in zip(texts, pieces)
        ]
        self._learn_chunks(set().union(*filter(None, chunks)))
        for text, own, split in zip(texts, pieces, chunks):
            if own is not None:
                yield b"".join(map(self.words.recent.__getitem__, own))
            elif split is not None:
                yield b"".join(map(self.chunks.recent.__getitem__, split))
            else:
                yield self._whole([text])[0]

    def _is_plain(self, text: str) -> bool:
        return not UNUSUAL.search(text) and not any(token in text for token in self.special)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, wanted: set[str]) -> None:
        new = list(self.words.missing(wanted))
        if new:
            self.words.recent.update(zip(new, self._words(new), strict=True))

    def _learn_chunks(self, wanted: set[str]) -> None:
        new = self.chunks.missing(wanted)
        simple = {c: (m[1].lower(), m[2]) for c in new if (m := WORD_AND_MARKS.fullmatch(c))}
        self._learn_words({part for pair in simple.values() for part in pair if part})
        words, chunks = self.words.recent, self.chunks.recent
        for chunk, (word, marks) in simple.items():
            chunks[chunk] = words[word] + words[marks] if marks else words[word]
        others = [c for c in new if c not in simple]
        if others:
            chunks.update(zip(others, self._whole(others), strict=True))

    def _words(self, words: list[str]) -> list[bytes]:
        """Encode all words in one call and cut the ids after those that end a word."""
        ids = np.array(self.bare.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES
        if len(ends) != len(words):
            return self._whole(words)
        joined, start, out = ids.tobytes(), 0, []
        for end in ends.tolist():
            out.append(joined[start:end])
            start = end
        return out


class Remembered:
    """Ids of words met lately; ``earlier`` holds those met before ``recent`` was last full."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def forget(self) -> None:
        """Once ``recent`` is full, forget the words that were not met since it last was."""
        if len(self.recent) > REMEMBERED_WORDS:
            self.recent, self.earlier = {}, self.recent

    def missing(self, wanted: set[str]) -> set[str]:
        """The words that are not known; all others are in ``recent`` afterwards."""
        new = wanted.difference(self.recent)
        again = {word: self.earlier[word] for word in new if word in self.earlier}
        self.recent.update(again)
        return new.difference(again)


def _drops_white_space(config: dict) -> bool:
    """Whether the pre-tokenizer keeps only matches that never hold white space, and words have ends."""
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    split = steps[0]
    pattern = (split.get("pattern") or {}).get("Regex", "")
    return bool(
        config["model"].get("end_of_word_suffix")
        and split.get("type") == "Split"
        and split.get("behavior") == "Removed"
        and split.get("invert")
        and pattern == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    )


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return TextEncoder(path)


def encoded(texts: Iterable[bytes], tokenizer_path: str, end_id: int | None) -> Iterator[bytes]:
    """Ids of each UTF-8 text as little-endian unsigned 32-bit numbers, ``end_id`` appended if given."""
    encoder = text_encoder(tokenizer_path)
    end = b"" if end_id is None else int(end_id).to_bytes(ID_BYTES, "little")
    for together in _by_size(texts):
        for ids in encoder.encode(together):
            yield ids + end


def _by_size(texts: Iterable[bytes]) -> Iterator[list[str]]:
    """The texts in lists of about ``TAKEN_TOGETHER`` bytes; a longer text has a list of its own."""
    together, size = [], 0
    for text in texts:
        if together and size + len(text) > TAKEN_TOGETHER:
            yield together
            together, size = [], 0
        together.append(text.decode("utf-8", "replace"))
        size += len(text)
    if together:
        yield together
