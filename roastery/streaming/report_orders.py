"""Service orders from incoming fault reports: one for every part a report names for its machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.operators import maintenance as M
from roastery.operators.fleet import part_numbers
from roastery.operators.orders import order_id, orders_from_requests
from roastery.sources.schemas import columns
from roastery.streaming.batches import BatchTable
from roastery.streaming.documents import once_per_path
from roastery.streaming.files import BatchKey, run_batches

REPORT_ORDERS = columns(
    "order_id STRING, machine_id STRING, part_id STRING, fault_code STRING, source_path STRING, created_ts TIMESTAMP, status STRING"
)
UNREADABLE = columns("path STRING, modification_time TIMESTAMP, reason STRING")


def earliest_per_order(orders: DataFrame) -> DataFrame:
    """Of several orders with one id, that of the earliest report."""
    rest = [name for name in REPORT_ORDERS.names if name != "order_id"]
    first = F.min_by(F.struct(*rest), F.struct("created_ts", "source_path"))
    return orders.groupBy("order_id").agg(first.alias("o")).select("order_id", "o.*")


def orders_from_reports(raw: DataFrame, machines: DataFrame, requests: DataFrame) -> DataFrame:
    """One pending order per registered machine and part that the raw reports name, unless a request has
    ordered that part for the machine already."""
    fields = docs.extract_fields(raw, keep=["path", "raw_text", "modification_time"])
    asked = fields.select(
        M.norm_id("machine_id").alias("machine_id"), F.explode(part_numbers()).alias("part_id"), "fault_code",
        F.col("path").alias("source_path"), F.col("modification_time").alias("created_ts"), F.lit("pending").alias("status"),
    )
    ordered = orders_from_requests(requests).select(M.norm_id("machine_id").alias("machine_id"), "part_id")
    new = asked.join(M.distinct_machines(machines).select("machine_id"), "machine_id", "left_semi").join(
        ordered, ["machine_id", "part_id"], "left_anti"
    )
    return earliest_per_order(new.withColumn("order_id", order_id(F.concat_ws("|", "machine_id", "part_id"))))


def stream_report_orders(listing: DataFrame, machines: DataFrame, requests: DataFrame, root: str, suffix: str = ".pdf") -> DataFrame:
    """Take each new report file once and append the orders it asks for.

    A part that was ordered stays ordered: a batch adds an order again only if its report is older than
    the one that the stored order came from, and readers see the older one. A replayed batch replaces
    its own rows. Files that hold no readable text are listed with the reason in ``unreadable_reports``.
    """
    spark = listing.sparkSession
    orders, unreadable = BatchTable(f"{root}/report_orders", REPORT_ORDERS), BatchTable(f"{root}/unreadable_reports", UNREADABLE)
    orders.ensure(spark)
    unreadable.ensure(spark)

    def handle(batch: DataFrame, key: BatchKey) -> None:
        raw = docs.raw_reports(batch).persist()
        unreadable.write(raw.where("parse_error IS NOT NULL").select("path", "modification_time", F.col("parse_error").alias("reason")), key)
        stored = earliest_per_order(orders.others(spark, key)).select("order_id", F.struct("created_ts", "source_path").alias("stored"))
        made = orders_from_reports(raw, machines, requests).join(stored, "order_id", "left")
        orders.write(made.where(F.col("stored").isNull() | (F.struct("created_ts", "source_path") < F.col("stored"))), key)
        raw.unpersist()

    run_batches(once_per_path(listing.where(docs.name_matches("path", suffix))), handle, f"{root}/_checkpoints/report_orders")
    return earliest_per_order(orders.read(spark))
