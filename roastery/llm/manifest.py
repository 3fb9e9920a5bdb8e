"""Merkle manifest of a table: one digest for all rows, and a short proof for each of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import stored

#: Digests that one parent covers.
FAN_OUT = 8


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: of each value its length in UTF-8 bytes, a colon and the value; ``-`` for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and the digests beside its path lead to."""
    return F.aggregate(path, digest, lambda h, step: F.sha2(F.concat(step["left"], h, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests beside a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def merkle_paths(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Build one tree for each group and one over the groups, and give every row its path to the root.

    ``rows`` has ``id``, ``grp`` (string) and ``leaf`` (the row's digest) beside ``carry``. Returns
    these with ``subroot`` (of the group), ``root`` and ``path``: for each level the digests to the
    ``left`` and ``right`` of the row's own branch. Leaves ascend by id within their group, groups by
    UTF-8 bytes; a null id or group comes first, rows that share an id are ordered by digest. A lone
    node is its own root. No rows give no rows.

    All windows span one run of siblings, so a group of any size is spread over all tasks.
    """
    # Groups are joined by a text that is never null and keeps their order.
    key = F.coalesce(F.concat(F.lit("="), "grp"), F.lit("")).alias("key")
    trees, subroots = _trees(rows.select(key, "id", "leaf", *carry), ["id", "leaf"])
    over_groups, _ = _trees(subroots.select(F.lit("").alias("key"), F.col("key").alias("id"), F.col("top").alias("leaf")), ["id"])
    upper = over_groups.select(F.col("id").alias("key"), F.col("top").alias("root"), F.col("path").alias("upper"))
    return trees.join(upper, "key").select(
        "id",
        F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).alias("grp"),
        "leaf",
        F.col("top").alias("subroot"),
        "root",
        F.concat("path", "upper").alias("path"),
        *carry,
    )


def _trees(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``top`` and ``path`` in the tree of their ``key``; and each key's ``top``."""
    leaves = _numbered(rows, order)
    levels = [leaves.withColumnRenamed("leaf", "h")]
    siblings = _siblings()
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = _in_runs(levels[-1].where("size > 1")).withColumns(siblings)
        parents = runs.where("slot = 0").select(
            "key", F.col("run").alias("nth"), F.ceil(F.col("size") / FAN_OUT).alias("size"), F.sha2(F.concat("h", "right"), 256).alias("h")
        )
        levels.append(stored(parents, "manifest"))
        largest = -(-largest // FAN_OUT)
    tops = [level.where("size = 1").select("key", F.col("h").alias("top")) for level in levels]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    # From the top down, each node puts its own siblings before its parent's path.
    none = F.array().cast("array<struct<left:string,right:string>>")
    above = levels[-1].withColumns({"top": F.col("h"), "path": none})
    for level in levels[-2::-1]:
        parents = above.select("key", F.col("nth").alias("run"), F.col("top").alias("top_above"), F.col("path").alias("path_above"))
        above = _in_runs(level).withColumns(siblings).join(parents, ["key", "run"], "left").withColumns(
            {
                "top": F.coalesce("top_above", "h"),
                "path": F.when(F.col("size") > 1, F.concat(F.array(F.struct("left", "right")), "path_above")).otherwise(none),
            }
        )
    return above.withColumnRenamed("h", "leaf").select(*rows.columns, "top", "path"), subroots


def _siblings() -> dict[str, Column]:
    """The joined digests to the ``left`` and ``right`` of a node in its run."""
    length = F.least(F.lit(FAN_OUT), F.col("size") - F.col("run") * FAN_OUT)
    slot, beside = F.col("slot"), Window.partitionBy("key", "run").orderBy("nth")
    left = [F.when(slot >= k, F.lag("h", k).over(beside)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("h", k).over(beside)) for k in range(1, FAN_OUT)]
    return {"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}


def _in_runs(nodes: DataFrame) -> DataFrame:
    """Adds the ``run`` of siblings that a node belongs to and its ``slot`` there."""
    return nodes.selectExpr("*", f"nth div {FAN_OUT} AS run", f"nth % {FAN_OUT} AS slot")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``nth``, the place within the key from 0, and ``size``, the key's number of rows.

    Rows are sorted in ranges; what the ranges before it hold of a key gives where a range starts.
    """
    order = ["key", *order, "row"]  # the row number lets a range end among equal rows
    sorted_rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
    ranges = stored(sorted_rows.withColumn("part", F.spark_partition_id()), "manifest")
    of_key = Window.partitionBy("key").orderBy("part")  # one row for each range that holds the key
    starts = ranges.groupBy("key", "part").agg(F.count("*").alias("n")).select(
        "key",
        "part",
        F.coalesce(F.sum("n").over(of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("size"),
    )
    nth = F.row_number().over(Window.partitionBy("key", "part").orderBy(*order)) - 1
    numbered = ranges.withColumn("nth", nth).join(starts, ["key", "part"])
    return stored(numbered.withColumn("nth", F.col("nth") + F.col("before")).drop("row", "part", "before"), "manifest")


def check_rows(
    docs: DataFrame, columns: Sequence[str], found: dict[str, str], id_col: str = "doc_id", group_col: str = "lang"
) -> DataFrame:
    """Build the manifest of ``docs`` and hold the rows as they were found later against it.

    ``found`` names, for columns that may have changed, the column with the value found. Returns
    ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (:func:`path_digest`), ``folded_root``
    (from the found row and the original digests beside its path) and ``verified``: whether both
    roots are equal. A null differs from every value, also from an empty text.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(group_col).cast("string").alias("grp"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([F.col(found.get(c, c)) for c in columns]).alias("found"),
    )
    return (
        merkle_paths(rows, carry=("found",))
        .withColumn("folded_root", fold(F.col("found"), F.col("path")))
        .select(
            "id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
