"""Exact copies of a text, whatever its white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
#: Parts that the copies of one text are merged in before they meet.
SALTS = 64


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``carry``.

    Texts are equal when identical without ASCII white space. Of equal texts the one with the most
    code points stays, then the smallest id; a null id comes last. Null and empty texts are equal.
    Rows that repeat both id and text are all marked as kept if that id is.

    Copies are combined in three steps that all group by the content itself beside its digest: in
    each task before the shuffle, then in salted groups, then across the salts. So a text that
    makes up much of the table is never gathered in one task.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        squeezed(F.col(text_col)).alias("content"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("points"),
        *carry,
    ).withColumns({"text_sha256": F.sha2("content", 256), "check": F.xxhash64("content")})
    # The smallest of these stays: most code points, then a known id, then the smallest one.
    order = F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("unknown"), "id")
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("text_sha256", "check", "content", "salt")
        .agg(F.min(order).alias("best"), F.count("*").alias("n"))
    )
    groups = salted.groupBy("text_sha256", "check", "content").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    # Content can be told by both digests from here on; the join splits partitions that are too large.
    known = groups.select("text_sha256", "check", F.col("best.id").alias("keep_id"), "group_size")
    return (
        rows.drop("content", "points")
        .join(known, ["text_sha256", "check"])
        .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *carry)
    )
