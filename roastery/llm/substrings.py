"""Remove every byte that lies in a long string found anywhere else, by sorted suffixes.

Strings of ``n_bytes`` are compared through anchors. Of the 64-byte grams in such a string, the one with
the smallest hash is its anchor, so equal strings have equal anchors, and neighbouring starts mostly
share theirs. Starts that share an anchor form a run; about one byte in two hundred starts a run.

* Runs of equal text are counted by digest: all that occurs twice is repeated, whatever the number.
* Runs that share an anchor but differ in text meet with their texts. What follows the anchor and
  what precedes it are sorted like suffixes, which tells how far each run agrees with another.

Passages can also count by their words. Blanks are then widened before the search, so that so many
words fill ``n_bytes`` however short they are, and what is found is measured in the text itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored, utf8_texts

GRAM = 64
#: Starts of a text that are searched at a time, which bounds the memory for very long texts.
CHUNK = 1 << 19
POSITION_BITS = np.uint64((1 << 20) - 1)
#: Bytes after the anchor up to which quicksort compares; blind tries order what is equal so far.
SHALLOW = 96
#: Runs with one anchor that a task compares by sorting; more are compared by digests of their strings.
SORTED_RUNS = 20_000

KEY = ["key_a", "key_b"]

#: White space of any kind as a blank.
BLANKS = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
INSIDE_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]{2}")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_hashes(text: bytes) -> np.ndarray:
    """Hash of the 64 bytes from each place on."""
    hashes = _mixed(np.ndarray((len(text) - 7,), "<u8", text, 0, (1,)))
    step = 8
    while step < GRAM:
        hashes = _mixed(hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:])
        step *= 2
    return hashes


def runs(text: bytes, n_bytes: int) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """Runs of starts with one anchor: start, width, reach, copies, bytes to the anchor, its hash, digest.

    The run's text holds the strings of ``width`` starts. Where a text repeats itself so closely that
    equal runs follow each other, they are one row with ``copies`` over 1 that reaches over all.
    """
    last = None
    for at in range(0, len(text) - n_bytes + 1, CHUNK):
        part = text[at : at + CHUNK + n_bytes - 1]
        hashes = gram_hashes(part)
        # Leftmost smallest gram of each string: hash above, place below.
        low = (hashes & ~POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        span, covered = n_bytes - GRAM + 1, 1
        while covered < span:
            step = min(covered, span - covered)
            low = np.minimum(low[:-step], low[step:])
            covered += step
        anchors = (low & POSITION_BITS).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
        widths = np.diff(np.append(starts, len(anchors)))
        own = anchors[starts]
        for start, width, anchor, h in zip(starts.tolist(), widths.tolist(), own.tolist(), hashes[own].view(np.int64).tolist()):
            digest = xxhash.xxh3_64_intdigest(part[start : start + width - 1 + n_bytes]) - (1 << 63)
            if last and last[5:] == (h, digest) and last[1] == width:
                last = (*last[:2], at + start + width - last[0], last[3] + 1, *last[4:])
                continue
            if last:
                yield last
            last = (at + start, width, width, 1, anchor - start, h, digest)
    if last:
        yield last


def agreement(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def suffix_order(texts: list[bytes], depth: int = 0, shallow: int = SHALLOW) -> list[int]:
    """Places of the texts in ascending order; all agree on the first ``depth`` bytes.

    Deep-shallow sorting: multikey quicksort by eight bytes at a time up to ``shallow``, then a blind
    trie for each group that is equal so far.
    """
    order, todo = [], [(list(range(len(texts))), depth)]
    while todo:
        group, depth = todo.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow:
            order += blind_trie_order(texts, group)
        else:
            pivot = texts[group[len(group) // 2]][depth : depth + 8]
            less, same, more = [], [], []
            for i in group:
                piece = texts[i][depth : depth + 8]
                (same if piece == pivot else less if piece < pivot else more).append(i)
            # The last pushed is ordered first. An unfinished piece means that the texts end here.
            todo += [(more, depth), (same, depth + 8 if len(pivot) == 8 else shallow), (less, depth)]
    return order


def blind_trie_order(texts: list[bytes], group: list[int]) -> list[int]:
    """Order of texts that share a long beginning.

    A node holds the depth at which its branches differ and a branch for each byte there (-1 where a
    text ends). A text goes down by those bytes alone, is compared with one leaf, and branches off
    where they part; the long common beginning is thus read once a text.
    """
    root: list | tuple = (group[0],)
    for i in group[1:]:
        text, node = texts[i], root
        while isinstance(node, list):
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        leaf = texts[node[0]]
        parts = agreement(text, leaf)
        above, node = None, root
        while isinstance(node, list) and node[0] < parts:
            above, node = node, node[1][_byte(text, node[0])]
        if isinstance(node, list) and node[0] == parts:
            branch = _byte(text, parts)
            node[1][branch] = (*node[1].get(branch, ()), i)  # equal texts share a leaf
            continue
        if text == leaf:
            grown: list | tuple = (*node, i)
        else:
            grown = [parts, {_byte(leaf, parts): node, _byte(text, parts): (i,)}]
        if above is None:
            root = grown
        else:
            above[1][_byte(text, above[0])] = grown
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, list):
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


def repeated_starts(texts: list[bytes], anchors: list[int], n_bytes: int) -> list[list[tuple[int, int]]]:
    """For each of some texts with one anchor, the ranges of starts whose string is in another.

    Two texts that agree on r bytes from the anchor on and on l bytes before it share the strings that
    start between n_bytes - r and l bytes before it. Texts are joined in order of what follows the
    anchor, longest agreement first, so all pairs that a join brings together agree on the same
    number of bytes there. Before the anchor, a text agrees most with its neighbours in order, and
    pairs further apart share no string that nearer ones don't. So each join compares the smaller
    side's texts with two neighbours each.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    after = [t[a:] for t, a in zip(texts, anchors)]
    before = [t[:a][::-1] for t, a in zip(texts, anchors)]

    def compare(i: int, j: int, right: int) -> None:
        left = agreement(before[i], before[j])
        if left + right >= n_bytes:
            for k in (i, j):
                found[k].append((anchors[k] - left, anchors[k] - n_bytes + right + 1))

    if len(texts) == 2:
        compare(0, 1, agreement(after[0], after[1]))
        return found
    order = suffix_order(after, GRAM)
    place = {i: n for n, i in enumerate(suffix_order(before))}
    by_place = {n: i for i, n in place.items()}
    rights = [agreement(after[i], after[j]) for i, j in zip(order, order[1:])]
    joined = list(range(len(order)))  # of each place in order, a place nearer to its side's first
    sides: dict[int, list[int]] = {n: [place[i]] for n, i in enumerate(order)}

    def side(n: int) -> int:
        while joined[n] != n:
            joined[n] = joined[joined[n]]
            n = joined[n]
        return n

    longest = max(anchors)
    for n in sorted(range(len(rights)), key=lambda n: -rights[n]):
        if rights[n] + longest < n_bytes:
            break
        a, b = side(n), side(n + 1)
        small, large = sorted((sides.pop(a), sides.pop(b)), key=len)
        for p in small:
            at = bisect_left(large, p)
            for q in large[max(0, at - 1) : at + 1]:
                compare(by_place[p], by_place[q], rights[n])
        joined[b] = a
        sides[a] = sorted(large + small)  # two ordered lists: merged in linear time
    return found


def blank_width(n_bytes: int, n_words: int | None) -> int:
    """Bytes for a blank with which any ``n_words`` + 1 words fill ``n_bytes``."""
    return max(1, -(-(n_bytes - n_words - 1) // n_words)) if n_words else 1


def widened(text: bytes, width: int) -> bytes:
    """The text with ``width`` bytes for each blank."""
    return text if width == 1 else text.translate(BLANKS).replace(b" ", b" " * width)


def long_passages(text: bytes, starts: list[tuple[int, int]], n_bytes: int, n_words: int) -> Iterator[tuple[int, int]]:
    """Bounds of the repeated passages of over ``n_words`` whole words, or of ``n_bytes`` and more.

    ``starts`` are those found in the widened text. Starts without a gap between them make one passage.
    """
    width = blank_width(n_bytes, n_words)
    blanks = np.flatnonzero(np.frombuffer(text.translate(BLANKS), np.uint8) == 32)
    wide = blanks + np.arange(len(blanks)) * (width - 1)

    def place(at: int) -> int:
        n = int(np.searchsorted(wide, at))
        return max(at - n * (width - 1), int(blanks[n - 1]) + 1 if n else 0)

    joined: list[list[int]] = []
    for low, high in sorted(starts):
        if joined and low <= joined[-1][1]:
            joined[-1][1] = max(high, joined[-1][1])
        else:
            joined.append([low, high])
    for low, high in joined:
        first, end = place(low), place(high - 1 + n_bytes)
        divided = sum(at > 0 and bool(INSIDE_WORD.match(text, at - 1)) for at in (first, end))
        if end - first >= n_bytes or len(text[first:end].split()) - divided > n_words:
            yield first, end


def repeated_spans(docs: DataFrame, n_bytes: int, text_col: str, width: int = 1) -> DataFrame:
    """Ranges of repeated starts of each text: the key columns, ``starts`` (array of ``low``, ``high``).

    ``docs`` has the key columns, which tell rows apart unless they are equal, and the text. Starts
    are places in the text with ``width`` bytes for each blank.
    """
    names = [*KEY, "start", "width", "reach", "copies", "to_anchor", "anchor", "digest"]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner, rows = batch.select(KEY), [], []
            for row, text in enumerate(utf8_texts(batch.column("text"))):
                for found in runs(widened(text, width), n_bytes):
                    rows.append(found)
                    owner.append(row)
            if rows:
                made = [pa.array(c) for c in np.array(rows, np.int64).T]
                yield pa.RecordBatch.from_arrays([*keys.take(pa.array(owner)).columns, *made], names)

    texts = docs.select(*KEY, F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(find_runs, ", ".join(f"{n} long" for n in names)), "substrings")
    kinds = found.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("n"), *[F.first(c).alias(c) for c in [*KEY, "start", "width", "to_anchor"]]
    )
    kinds = stored(kinds, "substrings")
    whole = found.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        *KEY, F.col("start").alias("low"), F.expr("start + reach").alias("high")
    )
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = F.struct("start", "width", "to_anchor", "anchor", "n", "kinds")
    # A text can only have so many runs as it has bytes.
    wanted = kinds.join(mixed, "anchor").groupBy(*KEY).agg(F.collect_list(wanted).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys = zip(*(batch.column(k).to_pylist() for k in KEY))
            seen = set()
            for row, (key, text) in enumerate(zip(keys, utf8_texts(batch.column("text")))):
                if key in seen:  # a row repeated whole; its runs are counted already
                    continue
                seen.add(key)
                text = widened(text, width)
                for r in batch.column("runs")[row].as_py():
                    end = r["start"] + r["width"] - 1 + n_bytes
                    rows.append((*key, r["start"], r["to_anchor"], r["anchor"], r["n"], r["kinds"], text[r["start"] : end]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], cut_names)

    cut_names = [*KEY, "start", "to_anchor", "anchor", "n", "kinds", "text"]
    kept = docs.join(wanted, KEY)
    cut_schema = ", ".join(f"{n} {'binary' if n == 'text' else 'long'}" for n in cut_names)
    contexts = stored(kept.withColumnRenamed(text_col, "text").mapInArrow(cut, cut_schema), "substrings")

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(group: list[tuple]) -> list[tuple]:
            ranges = repeated_starts([r[7] for r in group], [r[3] for r in group], n_bytes) if len(group) > 1 else []
            return [(r[0], r[1], r[2] + a, r[2] + b) for r, own in zip(group, ranges) if r[5] == 1 for a, b in own]

        group, out = [], []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][4] != row[4]:
                    out += spans(group)
                    group = []
                group.append(row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*KEY, "low", "high"])
                out = []
        if group and (out := spans(group)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*KEY, "low", "high"])

    span_schema = "key_a long, key_b long, low long, high long"
    few = contexts.where(F.col("kinds") <= SORTED_RUNS).repartition("anchor").sortWithinPartitions("anchor")
    partly = few.mapInArrow(sort_runs, span_schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, start, _, _, n, _, text in zip(*(c.to_pylist() for c in batch.columns)):
                count = len(text) - n_bytes + 1
                found = [xxhash.xxh3_128_digest(text[i : i + n_bytes]) for i in range(count)]
                columns = [[a] * count, [b] * count, range(start, start + count), [n] * count]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(found)], [*KEY, "low", "n", "string"])

    strings = contexts.where(F.col("kinds") > SORTED_RUNS).mapInArrow(digests, "key_a long, key_b long, low long, n long, string binary")
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    many = strings.where("n = 1").join(twice, "string").select(*KEY, "low", F.expr("low + 1").alias("high"))
    spans = whole.unionByName(partly).unionByName(many)
    return spans.groupBy(*KEY).agg(F.collect_set(F.struct("low", "high")).alias("starts"))


def remove_ranges(text: bytes, starts: list[tuple[int, int]], n_bytes: int) -> tuple[bytes, int]:
    """The text without the strings at the given ranges of starts, and the number of gaps."""
    kept, at, spans = [], 0, 0
    end = -1
    for low, high in sorted(starts):
        if low > end:
            kept.append(text[at:low])
            spans += 1
        end = max(end, high - 1 + n_bytes)
        at = end
    kept.append(text[at:])
    return b"".join(kept), spans


def remove_repeats(
    docs: DataFrame, n_bytes: int = 400, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), as_text: bool = False,
    n_words: int | None = None,
) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary), ``carry``.

    Each byte of the UTF-8 text that lies in a string of ``n_bytes`` (128 at least) which also starts
    anywhere else, in the same or another text, is removed; strings are judged on the input. A text
    that is null, empty or shorter stays as it is. Of texts that occur twice nothing stays. Rows
    repeated whole count as documents of their own. ``carry`` columns are handed on. ``as_text`` gives
    ``kept`` as a string, without the bytes that stay of a character that a cut divides. With ``n_words``,
    repeated passages of more words than that are removed too, however few bytes they have; blanks and
    line breaks then count as equal.
    """
    if n_bytes < 2 * GRAM:
        raise ValueError(f"n_bytes must be {2 * GRAM} at least")
    rows = docs.select(
        F.xxhash64(id_col, text_col).alias("key_a"),
        F.xxhash64(F.lit(1), text_col, id_col).alias("key_b"),
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        *carry,
    )
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text in enumerate(utf8_texts(batch.column("text"))):
                ranges = [(s["low"], s["high"]) for s in batch.column("starts")[row].as_py() or ()]
                if ranges and n_words:
                    kept, spans = remove_ranges(text, list(long_passages(text, ranges, n_bytes, n_words)), 1)
                else:
                    kept, spans = remove_ranges(text, ranges, n_bytes) if ranges else (text, 0)
                out.append((len(text), len(text) - len(kept), spans, kept.decode("utf-8", "ignore") if as_text else kept))
            made = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made, *(batch.column(c) for c in carry)], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept", *carry]
    kinds = [*[pa.int64()] * 3, pa.string() if as_text else pa.binary()]
    schema = f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}" + "".join(f", `{c}` {types[c]}" for c in carry)
    joined = rows.join(repeated_spans(rows, n_bytes, "text", blank_width(n_bytes, n_words)), KEY, "left")
    return joined.mapInArrow(strip, schema)
