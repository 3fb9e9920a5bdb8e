"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.llm.common import stored


def byte_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal rows, in order of id, into ``n_shards`` contiguous shards of nearly equal size.

    Returns one row per input row: ``id``, ``size`` (UTF-8 bytes of the text and one for its end; a
    null text counts as empty), ``text_crc32``, ``shard``, ``slot`` (place in the shard, from 0).
    Null ids come first; repeated rows each have a slot of their own; no rows give no shards.

    Only ids, sizes and checksums are shuffled. Each range of ids sums its own rows, the sums of
    the ranges give where each range starts, and a row belongs to the shard that holds its middle
    byte. A shard thus misses its target by less than its first and last text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),  # lets a range end among rows that share an id
    )
    order = ["id", "text_crc32", "size", "row"]
    ranges = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = starts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    in_part = Window.partitionBy("part").orderBy(*order)
    placed = (
        ranges.withColumns(
            {
                "upto": F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                "nth": F.row_number().over(in_part).cast("long") - 1,
            }
        )
        .join(F.broadcast(starts), "part")
    )
    placed = stored(
        placed.select(
            "id",
            "size",
            "text_crc32",
            F.expr("rows_before + nth").alias("place"),
            F.expr(f"int((2 * (bytes_before + upto) - size) * {int(n_shards)} div (2 * total))").alias("shard"),
        ),
        "shards",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
