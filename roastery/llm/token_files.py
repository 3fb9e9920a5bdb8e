"""Token ids stored in patched frame-of-reference blocks.

A segment holds the ids of whole documents, cut into blocks of 128. A block stores its minimum and,
for each id, the difference from it in a number of bits that holds a chosen share of the
differences; the others stand whole in an exception list. An index of where each block's bits and
exceptions start lets a reader decode any range of ids alone.

Layout, little-endian: ``PFR1``, ids (u4), blocks (u4); per block minimum (u4), first word of its
bits (u4), first exception (u4), width (u1); the bits (u8 words); exception places (u1); exception
differences (u4).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored, utf8_texts
from roastery.llm.tokens import ID_BYTES, encoded

MAGIC = b"PFR1"
BLOCK = 128
WORD_BITS = 64
#: Share of a block's differences that its width must hold.
PERCENTILE = 0.95
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 18

SEGMENT_SCHEMA = "part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary"


def encode_ids(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One segment of unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint64)
    padded[:n] = ids
    table = padded.reshape(blocks, BLOCK)
    low = table.min(axis=1) if blocks else np.zeros(0, np.uint64)
    table = table - low[:, None]
    kth = min(BLOCK - 1, int(percentile * BLOCK))
    typical = np.partition(table, kth, axis=1)[:, kth] if blocks else low
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    over = table >> widths[:, None].astype(np.uint64) > 0
    n_over = over.sum(axis=1)
    places = np.nonzero(over)[1].astype(np.uint8)
    differences = table[over].astype("<u4")
    table[over] = 0
    first_word = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // WORD_BITS))))
    words = np.zeros(first_word[-1], "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        columns = np.ascontiguousarray(table[chosen].T)
        packed = np.zeros((width * BLOCK // WORD_BITS, len(chosen)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * width, WORD_BITS)
            packed[word] |= columns[i] << np.uint64(shift)
            if shift + width > WORD_BITS:
                packed[word + 1] |= columns[i] >> np.uint64(WORD_BITS - shift)
        words[first_word[chosen][:, None] + np.arange(len(packed))] = packed.T
    first_over = np.concatenate(([0], np.cumsum(n_over)))[:-1]
    return b"".join(
        [
            MAGIC,
            np.array([n, blocks], "<u4").tobytes(),
            low.astype("<u4").tobytes(),
            first_word[:-1].astype("<u4").tobytes(),
            first_over.astype("<u4").tobytes(),
            widths.tobytes(),
            np.array([len(words), len(places)], "<u4").tobytes(),
            words.tobytes(),
            places.tobytes(),
            differences.tobytes(),
        ]
    )


def decode_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    n, blocks = np.frombuffer(data, "<u4", 2, 4).tolist()
    low, first_word, first_over = np.frombuffer(data, "<u4", 3 * blocks, 12).reshape(3, blocks)
    at = 12 + 12 * blocks
    widths = np.frombuffer(data, np.uint8, blocks, at)
    n_words, n_over = np.frombuffer(data, "<u4", 2, at + blocks).tolist()
    at += blocks + 8
    words = np.frombuffer(data, "<u8", n_words, at)
    places = np.frombuffer(data, np.uint8, n_over, at + 8 * n_words)
    differences = np.frombuffer(data, "<u4", n_over, at + 8 * n_words + n_over)
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    a, b = start // BLOCK, -(-stop // BLOCK)
    table = np.zeros((b - a, BLOCK), np.uint64)
    for width in np.unique(widths[a:b][widths[a:b] > 0]).tolist():
        chosen = np.flatnonzero(widths[a:b] == width)
        span = np.arange(width * BLOCK // WORD_BITS)
        packed = words[first_word[a:b][chosen].astype(np.int64)[:, None] + span].T.copy()
        columns = np.empty((BLOCK, len(chosen)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * width, WORD_BITS)
            columns[i] = packed[word] >> np.uint64(shift)
            if shift + width > WORD_BITS:
                columns[i] |= packed[word + 1] << np.uint64(WORD_BITS - shift)
        table[chosen] = (columns & np.uint64((1 << width) - 1)).T
    over_from, over_to = int(first_over[a]), int(first_over[b]) if b < blocks else n_over
    owner = np.searchsorted(first_over[a:b], np.arange(over_from, over_to), side="right") - 1
    table[owner, places[over_from:over_to]] = differences[over_from:over_to]
    table += low[a:b, None].astype(np.uint64)
    return table.ravel()[start - a * BLOCK : stop - a * BLOCK].astype("<u4")


def write_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write their ids, in ascending order of id; returns the segments written.

    Each range of ids becomes one file of segments (``part``, ``first``: ids before it in the file,
    ``n_ids``, ``doc_ids``, ``lengths``, ``ids``), committed by Spark, so a lost executor leaves no
    half-written file and any store that Spark writes to will do. A null text counts as empty; null ids come first; repeated
    rows are written as often as they occur; no rows give no segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        names, ids, total = [], [], 0

        def segment() -> pa.RecordBatch:
            data = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            lengths = [len(x) // ID_BYTES for x in ids]
            row = {"part": part, "first": before, "n_ids": total, "doc_ids": names, "lengths": lengths, "ids": data}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), encoded(utf8_texts(batch.column(1)), tokenizer_path, end_id)):
                names.append(name)
                ids.append(found)
                total += len(found) // ID_BYTES
                if total >= SEGMENT_IDS:
                    yield segment()
                    names, ids, total, before = [], [], 0, before + total
        if names:
            yield segment()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("ids", pa.binary())]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Text and row number let a range end among rows that share an id.
    spread = rows.withColumns({"digest": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ranged = spread.repartitionByRange("id", "digest", "row").sortWithinPartitions("id", "digest", "row")
    return stored(ranged.select("id", "text").mapInArrow(segments, SEGMENT_SCHEMA), "token_files")


def read_tokens(segments: DataFrame) -> DataFrame:
    """One row per document of the written segments: ``id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    offsets, before = {}, 0
    for part, n in sorted(segments.groupBy("part").agg(F.sum("n_ids")).collect()):  # one row for each file
        offsets[part] = before
        before += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, names, lengths, data = (column[row] for column in batch.columns)
                ids = decode_ids(data.as_buffer()).tobytes()
                sizes = np.array(lengths.values.to_numpy(zero_copy_only=False), np.int64)
                ends = np.cumsum(sizes)
                starts = offsets[part.as_py()] + first.as_py() + ends - sizes
                sums = [zlib.crc32(ids[ID_BYTES * (e - n) : ID_BYTES * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [names.values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    columns = segments.select("part", "first", "doc_ids", "lengths", "ids")
    return columns.mapInArrow(documents, "id long, start long, n_tokens long, ids_crc32 long")
