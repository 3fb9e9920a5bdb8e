"""Helpers shared by the text operators: stored steps, Arrow text access, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.session import new_run_dir

#: Texts taken from an Arrow batch at a time, so that Python objects never double a whole batch.
SLICE_ROWS = 256


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null gives empty bytes."""
    for start in range(0, len(column), SLICE_ROWS):
        for text in column.slice(start, SLICE_ROWS).cast(pa.binary()).to_pylist():
            yield text or b""


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of the undirected links ``a``, ``b`` (longs; neither is null).

    Returns ``node``, ``component`` (the smallest node reachable) for each node that has a link to
    another one; self-links and repeated links change nothing, and no links give no rows.

    Every round lets each node follow whichever of itself and its neighbours has the smallest
    hash, then replaces nodes by what they follow. The hashes change with the round, so chains
    and stars alike shrink by a constant factor, and the rounds grow with the logarithm of the
    number of nodes. Only sums per node are gathered; hubs are combined before the shuffle.
    """
    edges = stored(_plain(links), job)
    followed: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(followed))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("to"))).alias("best")
        )
        own = F.struct(F.xxhash64("node", seed).alias("h"), F.col("node").alias("to"))
        follow = stored(nearest.select("node", F.least("best", own)["to"].alias("to")), job)
        followed.append(follow)
        edges = stored(
            _plain(
                edges.join(follow.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
                .join(follow.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            ),
            job,
        )
    if not followed:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = followed[0]
    for later in followed[1:]:
        step = later.select(F.col("node").alias("to"), F.col("to").alias("next"))
        roots = roots.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    roots = stored(roots, job)
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(smallest, "to").select("node", "component")


def _plain(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
