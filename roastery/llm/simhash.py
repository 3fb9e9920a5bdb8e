"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import components, stored, utf8_texts

BITS = 64
HASH_SEED = 42

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space. A bit is set if it is set in over half of
    the hashes of all word shingles, repeats included. A text with fewer words has one shingle;
    without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[shingle_words - 1 :].tolist())]
    as_bytes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((as_bytes + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id`` (long) and ``fingerprint`` (long) of each row; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in utf8_texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of_batches, "id long, fingerprint long")


def ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` bits, as signed 64-bit numbers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at ``max_distance`` or fewer differing bits.

    Meet in the middle: each distinct fingerprint emits every variant within half the distance, and
    two fingerprints within the whole distance share a variant. All that share one lie within the
    whole distance of each other, so a link from each to the smallest keeps every group connected
    without writing its pairs. A variant has at most as many fingerprints as a ball has masks,
    whatever the number of documents.
    """
    if max_distance % 2 or max_distance < 2:
        raise ValueError("max_distance must be an even number of bits, 2 at least")
    masks = F.array(*[F.lit(m).cast("long") for m in ball(max_distance // 2)])
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(masks).alias("mask"))
    shared = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    pairs = shared.select(F.col("fingerprint").alias("b"), smallest.alias("a")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints at
    ``max_distance`` or fewer differing bits, the document's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows give repeated results; a row with a
    null id belongs to its component and is never its smallest. Only the two named columns are read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = components(near_links(prints, max_distance), "simhash").withColumnRenamed("node", "fingerprint")
    grouped = stored(
        first.join(linked, "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "simhash",
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
