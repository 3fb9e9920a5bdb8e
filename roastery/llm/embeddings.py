"""Near-duplicate vectors by cosine, compared tile by tile in order of principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.common import components, stored

#: Distinct vectors in a group; a task compares two groups, tile by tile.
GROUP_ROWS = 8192
TILE_ROWS = 1024
#: Screening in single precision may be off by so much; what passes is computed again in double.
SLACK = 1e-4


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the unit vectors, those of greatest variance first.

    Only one width x width matrix for each task reaches the Spark driver, summed on the way.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit = _matrix(batch.column(0), width)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            total += unit.T @ unit
        rows = [pa.array(range(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(rows, ["row", "moments"])

    parts = vectors.select("vector").mapInArrow(moments, "row int, moments array<double>")
    cells = parts.select("row", F.posexplode("moments").alias("column", "value"))
    found = cells.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((width, width))
    matrix[found["row"], found["column"]] = found["value"]
    return np.linalg.eigh(matrix)[1][:, ::-1]


def tile_links(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors ``a`` and ``b`` whose cosine is ``least`` or more.

    ``pa_`` and ``pb`` hold the same vectors along the principal axes. The leading half of the axes is
    multiplied first. What the rest can add is at most the product of the norms of the rests, so most
    pairs are out by then; the others get their exact cosine.
    """
    lead = max(1, pa_.shape[1] // 2)
    rest = [np.linalg.norm(p[:, lead:], axis=1).astype(np.float32) for p in (pa_, pb)]
    bound = pa_[:, :lead].astype(np.float32) @ pb[:, :lead].astype(np.float32).T
    bound += np.outer(*rest)
    i, j = np.nonzero(bound >= least - SLACK)
    if 8 * len(i) > bound.size:  # many are near: all products at once cost less than one by one
        close = (a @ b.T)[i, j] >= least - SLACK
        i, j = i[close], j[close]
    keep = []
    for at in range(0, len(i), 1 << 16):  # bounds the memory for copies of rows
        own = slice(at, at + (1 << 16))
        keep.append(np.einsum("ij,ij->i", a[i[own]], b[j[own]]) >= least)
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest label of each row's component after linking rows ``i`` and ``j``."""
    while len(i):
        low = np.minimum(labels[i], labels[j])
        before = labels.copy()
        np.minimum.at(labels, i, low)
        np.minimum.at(labels, j, low)
        np.minimum.at(labels, before, labels)  # a component's first row passes on what its rows found
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id``, ``kept``.

    Two rows are linked if the cosine of their vectors, in double precision, is ``least`` or more.
    ``component_id`` is the smallest id that links reach, the row's own included; ``kept`` marks it.
    A vector that is null, empty or zero, or holds a null or non-finite component, links with
    nothing. Of different lengths, the shorter counts as filled up with zeros. Rows that share an id
    are rows of their own, with links to each other if their vectors are close.

    Equal vectors are combined first, so copies are counted and never paired. Distinct ones are
    dealt by hash into groups, and each pair of groups is one task that returns a row's number of
    links and its component within the pair, not the links themselves.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.expr(
        "coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0), false)"
    )
    rows = stored(rows.withColumn("usable", usable), "embeddings")
    good = rows.where("usable")
    distinct = good.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "embeddings")
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    axes = principal_axes(distinct, width) if count else np.eye(width)
    groups = max(1, -(-count // GROUP_ROWS))

    def compare(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy(zero_copy_only=False)
        table = table.take(pa.array(np.argsort(own, kind="stable")))
        one = np.sort(own)
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        split = int(np.searchsorted(one, second)) if first != second else 0
        unit = _matrix(table["vector"], width)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turned = unit @ axes
        copies = table["copies"].to_numpy()
        n = len(unit)
        links, labels = np.zeros(n, np.int64), np.arange(n)
        left = range(0, split or n, TILE_ROWS)
        for a in left:
            a_end = min(a + TILE_ROWS, split or n)
            for b in range(split or a, n, TILE_ROWS):
                b_end = min(b + TILE_ROWS, n)
                i, j = tile_links(unit[a:a_end], unit[b:b_end], turned[a:a_end], turned[b:b_end], least)
                i, j = i + a, j + b
                if not split and a == b:
                    upper = i < j
                    i, j = i[upper], j[upper]
                links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
                labels = _joined(labels, i, j)
        found = np.flatnonzero(links)
        node = table["node"].to_numpy()
        return pa.table({"node": node[found], "links": links[found], "to": node[labels[found]]})

    own = F.pmod(F.xxhash64("node"), F.lit(groups)).cast("int")
    paired = (
        distinct.select("node", "vector", "copies", own.alias("own"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .select("node", "vector", "copies", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    )
    found = stored(paired.groupBy("first", "second").applyInArrow(compare, "node long, links long, to long"), "embeddings")
    linked = components(found.select(F.col("node").alias("a"), F.col("to").alias("b")), "embeddings")
    nodes = (
        distinct.select("node", "vector", "first_id", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = nodes.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    both = good.join(known, "vector").select("id", "n_links", "component_id").unionByName(alone)
    return both.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
