"""Ranked lexical search: the best documents for each of many questions.

Documents are indexed in segments that hold, for each term asked for, the documents with it. A
segment is searched term by term, the rarest first, with one accumulator for each document met. Once
the terms that are left cannot lift a new document among the best, no accumulator is added any more;
those that exist are still summed exactly.
"""

from __future__ import annotations

import math
import string
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import stored, utf8_texts

#: Terms are runs of ASCII letters and digits and of all signs beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Occurrences of asked terms after which a segment ends.
SEGMENT_HITS = 1 << 21
#: Terms of the items that are searched for together; they are sent to every task.
BLOCK_TERMS = 1 << 18

SEGMENT_SCHEMA = (
    "n_docs long, n_terms long, ids array<long>, lengths array<long>, holders array<int>, docs binary, counts binary"
)


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text in order, ASCII letters in lower case."""
    return text.translate(TERM_BYTES).split()


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: ``item``, ``rank`` (from 1), ``id``, ``score``.

    A term weighs the more the fewer documents hold it; its occurrences in a document count less the
    more there are, and the longer the document is against the mean (see :func:`term_weight` and
    :class:`Segment`). Equal scores are ranked by ascending id, a null id last. Each row of ``docs``
    is a document of its own. Rows that share an item id make one item with the terms of all. An item
    without terms, or whose terms no document holds, gives no rows.

    Items are searched for in blocks of about ``BLOCK_TERMS`` terms; for each block the documents are
    read once and indexed, and only the best of each task are shuffled.
    """
    letters = F.translate(F.col(item_text_col), string.ascii_uppercase, string.ascii_lowercase)
    asked = stored(
        items.select(F.col(item_col).cast("long").alias("item"), F.explode(F.regexp_extract_all(letters, F.lit(TERM), F.lit(0))).alias("term"))
        .distinct()
        .groupBy("item")
        .agg(F.collect_list("term").alias("terms")),
        "search_items",
    )
    n_blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 1) // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item"), F.lit(n_blocks))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(rows, {r.item: r.terms for r in asked.where(block == b).collect()}, k) for b in range(n_blocks)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item", "rank", "id", "score")


def term_weight(n_docs: int, holders: int) -> int:
    """Weight of a term that ``holders`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def _search_block(rows: DataFrame, items: dict[int | None, list[str]], k: int) -> DataFrame:
    number = {term.encode(): i for i, term in enumerate(sorted({t for terms in items.values() for t in terms}))}
    segments = stored(index(rows, number), "search_index")
    n_docs, n_terms = (n or 0 for n in segments.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    holders = [0] * len(number)
    for term, n in segments.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col")).collect():  # one row for each term
        holders[term] = n
    weights = [term_weight(n_docs, n) for n in holders]
    numbered = {
        item: sorted((t for t in (number[term.encode()] for term in terms) if holders[t] and weights[t]), key=lambda t: (holders[t], t))
        for item, terms in items.items()
    }

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = {item: Best(k) for item, terms in numbered.items() if terms}
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[i] for name in columns}, n_docs, n_terms)
                for item, top in tops.items():
                    top.add(*segment.search(numbered[item], weights, k, top.least))
        for item, top in tops.items():
            ids = pa.array(top.ids, pa.int64(), mask=top.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(top.scores)], ["item", "id", "score"])

    columns = ["ids", "lengths", "holders", "docs", "counts"]
    return segments.select(*columns).mapInArrow(best, "item long, id long, score long")


def index(rows: DataFrame, number: dict[bytes, int], segment_hits: int = SEGMENT_HITS) -> DataFrame:
    """Segments of ``rows`` (``id``, ``text``): which documents hold each numbered term, and how often.

    ``n_docs`` and ``n_terms`` count all documents with a term and all their terms; ``ids`` and
    ``lengths`` list the documents with a numbered one, ``holders`` says how many hold each term. A
    segment ends after ``segment_hits`` occurrences of numbered terms.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        ids, lengths, hits, found = [], [], [], array("i")

        def segment() -> pa.RecordBatch:
            owner = np.repeat(np.arange(len(ids)), hits)
            pairs, counts = np.unique(np.frombuffer(found, np.int32) * np.int64(len(ids)) + owner, return_counts=True)
            term, doc = np.divmod(pairs, max(1, len(ids)))
            row = {
                "n_docs": n_docs, "n_terms": n_terms, "ids": ids, "lengths": lengths,
                "holders": np.bincount(term, minlength=len(number)),
                "docs": doc.astype("<u4").tobytes(), "counts": counts.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                terms = terms_of(text)
                if terms:
                    n_docs += 1
                    n_terms += len(terms)
                    own = [number[t] for t in terms if t in number]
                    if own:
                        ids.append(name)
                        lengths.append(len(terms))
                        hits.append(len(own))
                        found.extend(own)
                if len(found) >= segment_hits:
                    yield segment()
                    n_docs = n_terms = 0
                    ids, lengths, hits, found = [], [], [], array("i")
        if n_docs:
            yield segment()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [
            ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("ids", longs), ("lengths", longs),
            ("holders", pa.list_(pa.int32())), ("docs", pa.binary()), ("counts", pa.binary()),
        ]
    )
    return rows.mapInArrow(segments, SEGMENT_SCHEMA)


#: Stands for a null id, which is ranked last.
NO_ID = np.iinfo(np.int64).max


class Segment:
    """One segment with what each occurrence of a term adds to a document's score, but for the weight."""

    def __init__(self, row: dict[str, pa.Scalar], n_docs: int, n_terms: int):
        self.ids = row["ids"].values.fill_null(NO_ID).to_numpy(zero_copy_only=False)
        lengths = row["lengths"].values.to_numpy(zero_copy_only=False)
        holders = row["holders"].values.to_numpy(zero_copy_only=False)
        self.starts = np.concatenate(([0], np.cumsum(holders, dtype=np.int64)))
        self.docs = np.frombuffer(row["docs"].as_buffer(), "<u4").astype(np.int64)
        counts = np.frombuffer(row["counts"].as_buffer(), "<u4").astype(np.int64)
        length = 100 - 50 + (50 * lengths * n_docs) // max(1, n_terms)  # 100 for a document of mean length
        self.gains = (1_000_000_000 * counts) // (1000 * counts + 20 * length[self.docs])
        self.most = np.zeros(len(holders), np.int64)
        self.most[holders > 0] = np.maximum.reduceat(self.gains, self.starts[:-1][holders > 0]) if len(self.gains) else 0

    def search(self, terms: list[int], weights: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the ``k`` best; ``terms`` come rarest first.

        Documents that score less than ``least`` are not wanted.
        """
        sums = np.zeros(len(self.ids), np.int64)
        left = sum(weights[t] * int(self.most[t]) for t in terms)
        alive = None
        for term in terms:
            start, end = self.starts[term], self.starts[term + 1]
            if start == end:
                continue
            docs, gains = self.docs[start:end], self.gains[start:end]
            if alive is None and left < max(least, sums.max(initial=0)):
                reached = np.partition(sums, -k)[-k] if len(sums) >= k else 0
                bar = max(least, int(reached))
                if left < bar:  # a document met only now would stay below the k-th best
                    alive = np.flatnonzero((sums > 0) & (sums + left >= bar))
            if alive is None:
                sums[docs] += weights[term] * gains
            else:
                at = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
                held = docs[at] == alive
                sums[alive[held]] += weights[term] * gains[at[held]]
            left -= weights[term] * int(self.most[term])
        if alive is None:
            alive = np.flatnonzero(sums)
        alive = alive[sums[alive] >= max(1, least)]
        return self.ids[alive], sums[alive]


class Best:
    """The ``k`` best documents so far and the least score that still counts."""

    def __init__(self, k: int):
        self.k, self.least = k, 0
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])
