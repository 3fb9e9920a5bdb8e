"""Sampled SentencePiece segmentations, several distinct ones per text, and their decoding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import utf8_texts

SPACE = "▁".encode()
#: Characters whose segmentations are drawn at once, at some 300 bytes each; a longer text is held alone.
CHARS_AT_ONCE = 120_000
#: Characters of the distinct words that a worker remembers, at some 200 bytes each.
REMEMBERED_CHARS = 2_000_000
CHAR_BITS = 21
#: Stands after each word; no text has it.
WORD_END = (1 << CHAR_BITS) - 1


def draw_keys(seeds: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What the draws at a place of a text depend on, besides their step."""
    return seeds + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Draws in (0, 1) that depend on nothing but the arguments (SplitMix64 finaliser)."""
    x = keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(14)).astype(float) * 2.0**-50 + 2.0**-52


def pick(weights: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each row of weights, the column that a draw falls on; never one of weight 0."""
    sums = np.cumsum(weights, axis=1)
    return np.argmax(sums > (draws * sums[:, -1])[:, None], axis=1)


def split_words(texts: list[str]) -> pa.DictionaryArray:
    """The words of all texts. A word starts with its spaces, or at the start of a text; pieces never span two words."""
    encoded = [t.encode() for t in texts]
    joined = b"".join(encoded)
    data = np.frombuffer(joined + bytes(len(SPACE)), np.uint8)
    is_space = np.logical_and.reduce([data[i : i + len(joined)] == byte for i, byte in enumerate(SPACE)])
    spaces = np.flatnonzero(is_space)
    opens = np.zeros(len(joined) + 1, bool)
    opens[spaces[np.diff(spaces, prepend=-len(SPACE) - 1) != len(SPACE)]] = True
    opens[np.cumsum([0, *map(len, encoded)])] = True  # the last one ends the last word
    bounds = np.flatnonzero(opens).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined)).dictionary_encode()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def in_order(values: np.ndarray) -> np.ndarray:
    """Places of the values in ascending order, equal ones as they come; small numbers are sorted fastest when stored in few bits."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")


class Words:
    """All ways to cut words into pieces; a word that returns is looked up instead of worked out again.

    The characters of all words stand side by side, with a place after each word for its end. ``left``
    counts those to the end of the word, and ``count`` the pieces that can start at a character. They stand
    from ``first`` on, shortest first: their ``size``, id (``piece``, -1: the character is spelled in several), ``share``
    (the chance of this piece, given that one starts there), ``upto`` (the shares up to this one) and ``rest``
    (those of the others). ``again`` marks where a word begins that has returned.
    """

    KINDS = {
        "first": np.int64, "count": np.int32, "left": np.int32, "again": bool,
        "size": np.int32, "piece": np.int32, "share": float, "upto": float, "rest": float,
    }

    def __init__(self, model: PieceModel):
        self.model = model
        for name, kind in self.KINDS.items():
            setattr(self, name, np.zeros(1, kind))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.n_chars = self.n_places = self.n_pieces = 0

    def places(self, words: list[str]) -> np.ndarray:
        """Where the characters of each word begin; no word is given twice."""
        found = self._look_up(words)
        new = list(compress(words, (found < 0).tolist()))
        self.again[found[found >= 0]] = True
        if self.known and self.n_chars + sum(map(len, new)) > REMEMBERED_CHARS:
            self._keep_returned()
            found = self._look_up(words)
            new = list(compress(words, (found < 0).tolist()))
            if self.n_chars + sum(map(len, new)) > REMEMBERED_CHARS:
                self.forget()
                found[:], new = -1, words
        if new:
            found[found < 0] = self._add(new)
        return found

    def _look_up(self, words: list[str]) -> np.ndarray:
        """Where the characters of each word begin, -1 for unknown words."""
        return np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))

    def _keep_returned(self) -> None:
        """Forget the words that have not returned since they were learned or last kept."""
        place = np.fromiter(self.known.values(), np.int64, len(self.known))
        stays = self.again[place]
        place = place[stays]
        sizes = self.left[place].astype(np.int64) + 1
        chars = ranges(place, sizes)
        count = self.count[chars].astype(np.int64)
        pieces = ranges(self.first[chars], count)
        self.n_chars, self.n_places, self.n_pieces = len(chars) - len(place), len(chars), len(pieces)
        for name in ("size", "piece", "share", "upto", "rest"):
            getattr(self, name)[: len(pieces)] = getattr(self, name)[pieces]
        self.left[: len(chars)] = self.left[chars]
        self.count[: len(chars)] = count
        self.first[: len(chars)] = np.cumsum(count) - count
        self.again[: len(chars)] = False
        self.known = dict(zip(compress(self.known, stays.tolist()), (np.cumsum(sizes) - sizes).tolist(), strict=True))

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        own = getattr(self, name)
        if at + len(values) > len(own):
            own = np.concatenate((own[:at], np.zeros(max(at, len(values)), own.dtype)))
            setattr(self, name, own)
        own[at : at + len(values)] = values

    def _add(self, words: list[str]) -> np.ndarray:
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes) - 1
        chars[ends] = WORD_END
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        order = in_order(left)[len(words) :]  # from the ends of all words to their starts
        count, size, piece, score, to = self._find_pieces(chars, order)
        first = np.cumsum(count) - count
        share = self._shares(np.cumsum(np.bincount(left)) - len(words), order, first, count, score, to)
        has = np.arange(count.max()) < count[:, None]
        table = np.zeros(has.shape)
        table[has] = share
        upto = np.cumsum(table, axis=1)
        rest = np.zeros(has.shape)
        rest[:, 1:] = upto[:, :-1]
        rest[:, :-1] += np.cumsum(table[:, :0:-1], axis=1)[:, ::-1]
        found = {"size": size, "piece": piece, "share": share, "upto": (upto / upto[:, -1:])[has], "rest": rest[has]}
        for name, values in found.items():
            self._put(name, self.n_pieces, values)
        self._put("left", self.n_places, left)
        self._put("again", self.n_places, np.zeros(len(chars), bool))
        for name, values in {"first": self.n_pieces + first, "count": count}.items():
            of_chars = np.zeros(len(chars), np.int64)
            of_chars[order] = values
            self._put(name, self.n_places, of_chars)
        place = self.n_places + ends + 1 - sizes
        self.known.update(zip(words, place.tolist(), strict=True))
        self.n_chars += len(order)
        self.n_places += len(chars)
        self.n_pieces += len(share)
        return place

    def _find_pieces(self, chars: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
        """Follow the model's prefix tree from every character at once.

        Returns the number of pieces from each character, in the given order, and of each piece its size,
        id and score and the character after it.
        """
        model = self.model
        at, nth, node = order, np.arange(len(order)), np.zeros(len(order), np.int64)
        count = np.zeros(len(order), np.int64)
        found, n = [], 0
        while len(at):
            node = model.children.get_indexer((node << CHAR_BITS) | chars[at + n]) + 1
            n += 1
            piece = model.piece_of[node]
            if n == 1:  # a character without a piece is spelled
                found.append((nth, 0, piece, np.where(piece < 0, model.spelled, model.score_of[node]), at + 1))
                bare = np.flatnonzero((piece < 0) & (chars[at] < len(model.byte_of)))
                piece[bare] = model.byte_of[chars[at[bare]]]
                count += 1
            else:
                ends = np.flatnonzero(piece >= 0)
                own = nth[ends]
                found.append((own, count[own], piece[ends], model.score_of[node[ends]], at[ends] + n))
                count[own] += 1
            on = np.flatnonzero(node)
            at, nth, node = at[on], nth[on], node[on]
        first = np.cumsum(count) - count
        total = int(count.sum())
        size, pieces, score, to = np.empty(total, np.int32), np.empty(total, np.int32), np.empty(total), np.empty(total, np.int64)
        for n, (own, rank, piece, value, after) in enumerate(found, 1):
            place = first[own] + rank
            size[place], pieces[place], score[place], to[place] = n, piece, value, after
        return count, size, pieces, score, to

    def _shares(
        self, bounds: np.ndarray, order: np.ndarray, first: np.ndarray, count: np.ndarray, score: np.ndarray, to: np.ndarray
    ) -> np.ndarray:
        """Turn scores into shares, from the ends of all words to their starts; characters between two bounds are as far from the end."""
        after = np.zeros(order.max() + 2)
        share = np.empty(len(score))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            begin, end = first[a], first[b] if b < len(first) else len(score)
            logs, starts = score[begin:end] + after[to[begin:end]], first[a:b] - begin
            top = np.maximum.reduceat(logs, starts)
            parts = np.exp(logs - np.repeat(top, count[a:b]))
            total = np.add.reduceat(parts, starts)
            after[order[a:b]] = top + np.log(total)
            share[begin:end] = parts / np.repeat(total, count[a:b])
        return share

    def draw(self, at: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """The piece from each character that a draw falls on."""
        piece = self.first[at]
        beyond = np.flatnonzero(self.upto[piece] <= draws)
        while len(beyond):
            piece[beyond] += 1
            beyond = beyond[self.upto[piece[beyond]] <= draws[beyond]]
        return piece

    def open_shares(self, at: np.ndarray, barred: np.ndarray) -> np.ndarray:
        """The shares of the pieces from each character, side by side, 0 for those that are barred."""
        nth = np.arange(barred.shape[1])
        piece = self.first[at][:, None] + nth
        is_open = (nth < self.count[at][:, None]) & ~barred
        return np.where(is_open, self.share[np.minimum(piece, self.n_pieces - 1)], 0.0)


def best_of_rows(row: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` greatest sums of each row, rows in order and greatest first."""

    def ranked(row: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((-sums, row))
        ordered = row[order]
        return order, np.arange(len(order)) - np.searchsorted(ordered, ordered)

    if not len(row):
        return np.zeros(0, np.int64)
    # Of the greatest sums of short runs, the one in place ``count`` is a bound that saves sorting the rest.
    runs = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.arange(len(row)) % 32 == 0))
    top = np.maximum.reduceat(sums, runs)
    order, rank = ranked(row[runs], top)
    last = order[rank == count - 1]
    bound = np.full(row.max() + 1, -np.inf)
    bound[row[runs[last]]] = top[last]
    high = np.flatnonzero(sums >= bound[row])
    order, rank = ranked(row[high], sums[high])
    return high[order[rank < count]]


class Lattice:
    """All ways to cut some normalised texts into pieces, the characters of the texts side by side."""

    def __init__(self, model: PieceModel, texts: list[str]):
        self.model, self.words = model, model.words
        self.chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.rows = np.repeat(np.arange(len(texts)), lengths)
        words = split_words(texts)
        place = self.words.places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        sizes = self.words.left[place].astype(np.int64)
        self.word_starts = np.cumsum(sizes) - sizes
        #: Where each character stands among the known words.
        self.known = ranges(place, sizes)

    def sample(self, count: int, seeds: np.ndarray) -> pa.Table:
        """Up to ``count`` distinct segmentations of each text: row, sample, ids, log_prob, inclusion.

        Gumbel top-k: each segmentation has its log probability plus Gumbel noise, and the greatest
        sums are an exact sample without replacement. They are found best first, without listing the
        segmentations: disjoint subsets wait by their greatest sum, which can be drawn from a
        subset's total alone. The segmentation that takes the sum of the top subset is drawn and
        emitted, and the rest of the subset is cut by where it first departs from it. All texts take
        each step together.

        The inclusion score is the chance that the segmentation is sampled, given the first sum that
        was not; 1 where all are returned.
        """
        words, n_rows = self.words, len(self.starts)
        keys = draw_keys(seeds[self.rows], np.arange(len(self.rows)) - self.starts[self.rows])
        # Waiting subsets: row, greatest sum, the step whose segmentation they share up to a place
        # (-1: nothing is shared), that place, and the pieces that must not start there.
        row, step_of, place = np.arange(n_rows), np.full(n_rows, -1), np.full(n_rows, -1)
        sums = -np.log(-np.log(uniform(seeds, 0)))
        barred = np.zeros((n_rows, self.model.width), bool)
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        found = []
        for step in range(count):
            head = np.concatenate(([True], row[1:] != row[:-1]))[: len(row)]
            if not head.any():
                break
            at_row, top, at_place, at_barred = row[head], sums[head], place[head], barred[head]
            path, piece = self._complete(step, keys, taken, at_row, step_of[head], at_place, at_barred)
            taken.append((path, piece))
            rows = self.rows[path]
            logs = np.log(words.share[piece])
            log_prob = np.bincount(rows, logs, n_rows)
            found.append((at_row, np.full(len(at_row), step), self._ids(path, piece, at_row), log_prob[at_row], top))

            before = np.cumsum(logs) - logs
            base, limit, since = np.zeros(n_rows), np.zeros(n_rows), np.zeros(n_rows, np.int64)
            opening = np.flatnonzero(np.diff(rows, prepend=-1))
            base[rows[opening]] = before[opening]
            limit[at_row], since[at_row] = top, at_place
            rest = words.rest[piece]
            departs = at_place >= 0
            again = np.searchsorted(path, at_place[departs])
            again_bars = at_barred[departs]
            again_bars[np.arange(len(again)), piece[again] - words.first[self.known[path[again]]]] = True
            rest[again] = words.open_shares(self.known[path[again]], again_bars).sum(axis=1)
            new = np.flatnonzero((rest > 0) & (path >= since[rows]))
            new_row = rows[new]
            mass, limit = before[new] - base[new_row] + np.log(rest[new]), limit[new_row]
            # Gumbel noise at each subset's mass, given that it stays below the sum just emitted.
            noise = -np.log(uniform(keys[path[new]], 2 * step + 1))
            below = mass - np.log(np.exp(np.minimum(mass - limit, 700.0)) + noise)
            best = best_of_rows(new_row, below, count - step)
            new, new_row, below = new[best], new_row[best], below[best]
            bars = np.zeros((len(new), self.model.width), bool)
            bars[np.arange(len(new)), piece[new] - words.first[self.known[path[new]]]] = True
            same = np.flatnonzero(np.isin(new, again))
            bars[same] = again_bars[np.searchsorted(again, new[same])]

            row, sums = np.concatenate((row[~head], new_row)), np.concatenate((sums[~head], below))
            best = best_of_rows(row, sums, count - step)
            step_of = np.concatenate((step_of[~head], np.full(len(new), step)))[best]
            place = np.concatenate((place[~head], path[new]))[best]
            barred = np.concatenate((barred[~head], bars))[best]
            row, sums = row[best], sums[best]
        limit = np.full(n_rows, -np.inf)
        np.maximum.at(limit, row, sums)
        owner, nth, log_prob = (np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in (0, 1, 3))
        owner, nth = owner.astype(np.int64), nth.astype(np.int32)
        inclusion = -np.expm1(-np.exp(np.minimum(log_prob - limit[owner], 700.0)))
        ids = pa.chunked_array([f[2] for f in found], pa.list_(pa.int32()))
        made = pa.table([owner, nth, ids, log_prob, inclusion], ["row", "sample", "ids", "log_prob", "inclusion"])
        return made.take(np.lexsort((nth, owner)))

    def _complete(
        self, step: int, keys: np.ndarray, taken: list[tuple[np.ndarray, np.ndarray]],
        row: np.ndarray, step_of: np.ndarray, place: np.ndarray, barred: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Draw one segmentation from a subset of each given row: where its pieces start, and the pieces."""
        words, n = self.words, len(self.rows)
        pieces = np.full(n, -1)
        until, source = np.full(len(self.starts), n + 1), np.full(len(self.starts), -1)
        until[row], source[row] = place, step_of
        for earlier in np.unique(step_of[step_of >= 0]).tolist():
            path, cuts = taken[earlier]
            rows = self.rows[path]
            same = (source[rows] == earlier) & (path < until[rows])
            pieces[path[same]] = cuts[same]
        departs = place >= 0
        at = place[departs]
        drawn = words.first[self.known[at]] + pick(words.open_shares(self.known[at], barred[departs]), uniform(keys[at], 2 * step + 2))
        pieces[at] = drawn
        on = words.size[drawn] < words.left[self.known[at]]
        later = self.word_starts[self.word_starts > until[self.rows[self.word_starts]]]
        at = np.concatenate((at[on] + words.size[drawn[on]], later))
        known = self.known[at]
        while len(at):
            drawn = words.draw(known, uniform(keys[at], 2 * step + 2))
            pieces[at] = drawn
            size = words.size[drawn]
            on = np.flatnonzero(size < words.left[known])
            size = size[on]
            at, known = at[on] + size, known[on] + size
        path = np.flatnonzero(pieces >= 0)
        return path, pieces[path]

    def _ids(self, path: np.ndarray, piece: np.ndarray, rows: np.ndarray) -> pa.ListArray:
        """Piece ids along the path, one list for each of the rows."""
        ids = self.words.piece[piece]
        per_row = np.bincount(self.rows[path], minlength=len(self.starts))
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            chars, nth = np.unique(self.chars[path[unknown]], return_inverse=True)
            spelled = pa.array([self.model.spell(chr(c)) for c in chars.tolist()], pa.list_(pa.int32())).take(pa.array(nth))
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = spelled.value_lengths().to_numpy()
            per_row = np.bincount(self.rows[path], sizes, len(self.starts)).astype(np.int64)
            is_spelled = np.repeat(ids < 0, sizes)
            ids = np.repeat(ids, sizes)
            ids[is_spelled] = spelled.flatten().to_numpy()
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(per_row[rows]))), pa.int32()), pa.array(ids, pa.int32()))


class PieceModel:
    """A SentencePiece model and the prefix tree of its pieces.

    Pieces never span the start of a word. A segmentation's probability is the product of its
    pieces' probabilities, divided by the sum over all segmentations. A unigram model holds those of
    the pieces; a merge model ranks its pieces, and they count as 1 / rank. A character without a
    piece is spelled in bytes.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(self.model.get_piece_size()) if not self._special(i)]
        scores = {i: self.model.get_score(i) for i in ids}
        if min(scores.values()) < -100:
            total = math.log(sum(1 / (n + 1) for n in range(len(ids))))
            ranked = sorted(ids, key=lambda i: (-scores[i], i))
            scores = {i: -math.log(n + 1) - total for n, i in enumerate(ranked)}
        self.spelled = min(scores.values()) - 1
        self.bytes = {}
        for i in range(self.model.get_piece_size()):
            if self.model.is_byte(i):
                self.bytes[int(self.model.id_to_piece(i)[3:-1], 16)] = i
        pieces = {self.model.id_to_piece(i): i for i in ids}
        # A node's number is the place of its key (parent and character) plus 1; the root is 0.
        nodes: dict[int, int] = {}
        ends = {}
        for piece, i in pieces.items():
            node = 0
            for char in piece:
                node = nodes.setdefault((node << CHAR_BITS) | ord(char), len(nodes) + 1)
            ends[node] = i
        #: What each id stands for in a normalised text; ids without text of their own are empty.
        self.spelling = pa.array([self._spelling(i) for i in range(self.model.get_piece_size())], pa.binary())
        self.children = pd.Index(np.fromiter(nodes, np.int64, len(nodes)))
        self.piece_of = np.full(len(nodes) + 1, -1, np.int32)
        self.score_of = np.zeros(len(nodes) + 1)
        self.piece_of[list(ends)] = list(ends.values())
        self.score_of[list(ends)] = [scores[i] for i in ends.values()]
        #: Characters of the longest piece.
        self.width = max(map(len, pieces))
        #: The id that spells each character of a single byte.
        self.byte_of = np.array([self.spell(chr(n))[0] for n in range(128)], np.int32)
        self.words = Words(self)

    def _special(self, i: int) -> bool:
        m = self.model
        return m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)

    def _spelling(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else b"" if self._special(i) else piece.encode()

    def join(self, ids: pa.ListArray) -> pa.Array:
        """The normalised text, in UTF-8, that each list of ids stands for."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.spelling.take(ids.values)), b"")

    def spell(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes.get(b, self.model.unk_id()) for b in char.encode()) if self.bytes else (self.model.unk_id(),)

    def sample(self, texts: list[str], count: int, seeds: list[int]) -> pa.Table:
        """Segmentations of each text, see :meth:`Lattice.sample`."""
        return Lattice(self, texts).sample(count, np.array([s % (1 << 64) for s in seeds], np.uint64))

    def normalized(self, texts: Iterator[bytes]) -> Iterator[list[str]]:
        """The texts as the model reads them, in groups of bounded size."""
        group, size = [], 0
        for text in texts:
            text = self.model.normalize(text.decode("utf-8", "replace"))
            if group and size + len(text) > CHARS_AT_ONCE:
                yield group
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield group


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of this Python worker, kept between tasks."""
    return PieceModel(path)


def sampled_segmentations(
    rows: DataFrame, model_path: str, count: int, key_cols: tuple[str, ...], text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Up to ``count`` distinct segmentations of each text, drawn by their probability.

    Returns the key columns (as given) and ``sample`` (from 0, in order of drawing), ``ids``,
    ``log_prob``, ``inclusion`` and ``restored``: whether the ids, decoded again, give the text as the
    model normalises it (false only if the model has no piece for a character). The draw depends on the key and ``seed`` alone, so any rerun gives
    the same. A null or empty text has one segmentation, without ids. Repeated keys repeat their
    draws; a key column may be null.
    """
    names = [*key_cols, "sample", "ids", "log_prob", "inclusion", "restored"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            seeds, first = batch.column(batch.num_columns - 1).to_pylist(), 0
            for texts in model.normalized(utf8_texts(batch.column(batch.num_columns - 2))):
                made = model.sample(texts, count, seeds[first : first + len(texts)]).combine_chunks()
                row, ids = made["row"].combine_chunks(), made["ids"].combine_chunks()
                restored = pc.equal(model.join(ids), pa.array([t.encode() for t in texts], pa.binary()).take(row))
                own = batch.slice(first, len(texts)).take(row)
                columns = [made[name].combine_chunks() for name in names[-5:-1]]
                yield pa.RecordBatch.from_arrays([*own.columns[:-2], *columns, restored], names)
                first += len(texts)

    chosen = rows.select(*key_cols, F.col(text_col).alias("__text"), F.xxhash64(F.lit(seed), *key_cols).alias("__seed"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-2])
    return chosen.mapInArrow(of_batches, f"{kinds}, sample int, ids array<int>, log_prob double, inclusion double, restored boolean")


def decode(ids: list[int], model_path: str) -> str:
    """The text of a segmentation."""
    return piece_model(model_path).model.decode(list(ids))
