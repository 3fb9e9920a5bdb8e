"""Service-order write-back: one pending order per request, idempotently.

The order id is derived from the request id (``SO-`` and 20 hex digits of its SHA-256),
so a retried or replayed request maps to the same order and is skipped when an order
already exists. Text fields are stored verbatim: nothing is spliced into SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.operators.maintenance import norm_id

ORDER_COLUMNS = [
    "order_id", "request_id", "machine_id", "created_ts", "fault_code", "part_id", "technician_notes", "status",
]


def order_id(request_id="request_id") -> Column:
    col = F.col(request_id) if isinstance(request_id, str) else request_id
    return F.concat(F.lit("SO-"), F.upper(F.substring(F.sha2(col, 256), 1, 20)))


def orders_from_requests(requests: DataFrame) -> DataFrame:
    """One pending order per distinct request_id, fields from its earliest request."""
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct("machine_id", "fault_code", "part_id", "technician_notes"), F.col("requested_ts")).alias("r"),
        F.min("requested_ts").alias("created_ts"),
    )
    return first.select(
        order_id().alias("order_id"),
        "request_id",
        F.col("r.machine_id").alias("machine_id"),
        "created_ts",
        F.col("r.fault_code").alias("fault_code"),
        F.col("r.part_id").alias("part_id"),
        F.col("r.technician_notes").alias("technician_notes"),
        F.lit("pending").alias("status"),
    )


def new_orders(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Orders for requests that have none yet (anti-join on request_id)."""
    return orders_from_requests(requests).join(existing.select("request_id"), "request_id", "left_anti").select(
        *ORDER_COLUMNS
    )


def open_parts(orders: DataFrame) -> DataFrame:
    """Sorted distinct part_id of pending orders per machine (ids trimmed, upper-cased)."""
    return (
        orders.where(F.col("status") == "pending")
        .groupBy(norm_id("machine_id").alias("machine_id"))
        .agg(F.array_sort(F.collect_set("part_id")).alias("open_order_parts"))
    )
