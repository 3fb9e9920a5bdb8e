"""Pack documents into sequences of bounded length by vector best-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import stored, utf8_texts
from roastery.llm.tokens import ID_BYTES, encoded

MAX_TOKENS = 4096
#: Sequences that are open at once in a packing group; the loss is at most one part-filled sequence a group.
GROUP_SEQUENCES = 4096
GROUP_PIECES = 1 << 16

PIECES_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"


def pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The texts as token ids with ``end_id``, cut only where longer than ``max_tokens``.

    One row per piece: ``id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``. A null text counts as empty and gives one piece, the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoded(utf8_texts(batch.column(1)), tokenizer_path, end_id)):
                for piece, at in enumerate(range(0, len(ids), ID_BYTES * max_tokens)):
                    own = ids[at : at + ID_BYTES * max_tokens]
                    rows.append((name, piece, at // ID_BYTES, len(own) // ID_BYTES, zlib.crc32(own)))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, none of which exceeds ``capacity`` (tokens, documents, attention cost).

    A piece of n tokens takes n tokens, one document and n * n of attention cost. Longest first, each
    goes to the open bin that it fits under every constraint and whose residual capacity, as a share
    of the whole and weighted, is then the shortest vector; a new bin opens only if none fits.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    scale = weights / capacity
    residual = np.empty((3, 1024))
    names = np.empty(1024, np.int64)
    n_open = n_bins = 0
    for i in order.tolist():
        length = float(lengths[i])
        demand = (length, 1.0, length * length)
        tokens, documents, attention = residual[:, :n_open]
        fits = np.flatnonzero((tokens >= demand[0]) & (documents >= 1.0) & (attention >= demand[2]))
        if len(fits):
            left = (residual[:, fits] - np.array(demand)[:, None]) * scale[:, None]
            at = fits[np.argmin(np.einsum("ij,ij->j", left, left))]
        else:
            if n_open == residual.shape[1]:
                residual, names = np.concatenate([residual, residual], axis=1), np.concatenate([names, names])
            at, n_open = n_open, n_open + 1
            residual[:, at], names[at] = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = names[at], capacity[0] - residual[0, at]
        residual[:, at] -= demand
        if (residual[:, at] < 1.0).any():  # nothing more fits
            n_open -= 1
            residual[:, at], names[at] = residual[:, n_open], names[n_open]
    return bins, offsets


def pack(
    parts: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (see :func:`pieces`), each of which must fit alone.

    Sequences hold up to ``max_tokens`` tokens, ``max_documents`` pieces and ``max_attention``
    attention cost (the sum of squared lengths); without the last two, tokens alone bind. ``weights``
    say how much each residual counts in the choice of a sequence.

    The pieces are dealt by hash into groups of some thousand sequences, which are packed apart: a
    group fills its sequences nearly full, and memory stays bounded whatever the input. Repeated rows
    are packed as often as they occur; no rows give no sequences.
    """
    parts = stored(parts, "packing")
    tokens, count = parts.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(1, -(-tokens // (GROUP_SEQUENCES * max_tokens)), -(-count // GROUP_PIECES))
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(table["length"].to_numpy(), capacity, np.array(weights))
        group = table["group"][0].as_py()
        table = table.append_column("sequence_id", pa.array(bins * groups + group))
        return table.append_column("offset", pa.array(offsets)).drop_columns(["group"])

    # The row's number spreads rows that repeat a document.
    group = F.pmod(F.xxhash64("id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    dealt = parts.withColumn("group", group)
    return dealt.groupBy("group").applyInArrow(fill, f"{PIECES_SCHEMA}, sequence_id long, offset long")
