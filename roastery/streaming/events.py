"""Event streams: service orders from requests, hourly usage, and repeat-fault alerts.

Each is a ``foreachBatch`` job over a file stream whose output lives in a
:class:`~roastery.streaming.batches.BatchTable`: a batch dedupes against what other
batches stored, so replayed requests, replayed log rows and replayed micro-batches add
nothing, even when a stream's checkpoint is lost and it reads every file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import maintenance as M
from roastery.operators.orders import new_orders
from roastery.sources.schemas import SERVICE_ORDERS, columns
from roastery.streaming.batches import BatchTable
from roastery.streaming.files import BatchKey, landed_stream, run_batches

USAGE_SEEN_SCHEMA = columns(
    "request_id STRING, hour TIMESTAMP, endpoint_name STRING, input_token_count BIGINT, "
    "output_token_count BIGINT, latency_ms BIGINT, day DATE, month DATE"
)

USAGE_HOURLY_SCHEMA = columns(
    "hour TIMESTAMP, endpoint_name STRING, requests BIGINT, input_tokens BIGINT, output_tokens BIGINT, max_latency_ms BIGINT"
)

FAULT_SEEN_SCHEMA = columns(
    "event_id STRING, machine_id STRING, fault_code STRING, event_ts TIMESTAMP, day DATE, month DATE"
)

ALERT_SCHEMA = columns("event_id STRING, machine_id STRING, fault_code STRING, event_ts TIMESTAMP")


def stream_orders(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn newly landed order requests into pending service orders, one per request_id."""
    orders = BatchTable(f"{root}/service_orders", SERVICE_ORDERS)
    orders.ensure(spark)
    requests = landed_stream(spark, data_dir, "order_requests", max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, key: BatchKey) -> None:
        orders.write(new_orders(batch, orders.others(spark, key)), key)

    run_batches(requests, handle, f"{root}/_checkpoints/service_orders")
    return orders.read(spark)


def _with_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn("day", F.to_date(time)).withColumn("month", F.trunc("day", "month"))


def _between_days(stored: DataFrame, first, last) -> DataFrame:
    """Stored rows of the days from ``first`` to ``last``, read from their month folders alone,
    and those without a day."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    inside = F.col("month").between(F.trunc(lo, "month"), hi) & F.col("day").between(lo, hi)
    return stored.where(inside | F.col("month").isNull())


def stream_usage_hourly(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly usage per endpoint from the usage log; each request_id counts once.

    A batch stores the requests that no other batch stored, then appends the new totals of the
    hours it touched. An hour's count only grows, so its row with most requests is current.
    """
    seen = BatchTable(f"{root}/usage_requests", USAGE_SEEN_SCHEMA, ("month",))
    hourly = BatchTable(f"{root}/usage_hourly", USAGE_HOURLY_SCHEMA)
    seen.ensure(spark)
    hourly.ensure(spark)
    log = landed_stream(spark, data_dir, "endpoint_usage", max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, key: BatchKey) -> None:
        # Copies of a request are identical rows, so they share its day: only stored days
        # that this batch touches need checking.
        rows = _with_day(batch.dropDuplicates(["request_id"]), "request_time").withColumn(
            "hour", F.date_trunc("hour", "request_time")
        )
        days = batch.agg(F.to_date(F.min("request_time")), F.to_date(F.max("request_time"))).first()
        earlier = _between_days(seen.others(spark, key), *days)
        seen.write(rows.join(earlier.select("request_id"), "request_id", "left_anti"), key)
        touched = rows.select("hour", "endpoint_name").distinct().withColumnsRenamed({"hour": "h", "endpoint_name": "e"})
        totals = _between_days(seen.read(spark), *days).groupBy("hour", "endpoint_name").agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("input_token_count"), F.lit(0)).alias("input_tokens"),
            F.coalesce(F.sum("output_token_count"), F.lit(0)).alias("output_tokens"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        same = F.col("hour").eqNullSafe(F.col("h")) & F.col("endpoint_name").eqNullSafe(F.col("e"))
        hourly.write(totals.join(touched, same, "left_semi"), key)

    run_batches(log, handle, f"{root}/_checkpoints/usage_hourly")
    sums = F.struct("requests", "input_tokens", "output_tokens", "max_latency_ms")
    return hourly.read(spark).groupBy("hour", "endpoint_name").agg(F.max_by(sums, "requests").alias("s")).select(
        "hour", "endpoint_name", "s.*"
    )


def stream_fault_alerts(
    spark: SparkSession,
    data_dir: str,
    machines: DataFrame,
    root: str,
    n: int = 3,
    days: int = 18,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raise an alert per fault whose machine and code reach ``n`` faults within ``days``
    days, late events included; each alert is appended once.

    A batch stores its new registered faults (in month folders), then looks for repeats only
    among the (machine, code) keys it touched, reading only the months its faults can affect,
    and appends the alerts that no other batch raised. A late fault may still raise the count of
    an earlier alert, so counts are taken from the stored faults when the alerts are read.
    """
    events = BatchTable(f"{root}/fault_events", FAULT_SEEN_SCHEMA, ("month",))
    alerts = BatchTable(f"{root}/fault_alerts", ALERT_SCHEMA)
    events.ensure(spark)
    alerts.ensure(spark)
    ids = M.distinct_machines(machines).select("machine_id")
    log = landed_stream(spark, data_dir, "fault_events", max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, key: BatchKey) -> None:
        faults = _with_day(M.normalized_faults(batch).join(ids, "machine_id", "left_semi"), "event_ts")
        span = faults.groupBy("machine_id", "fault_code").agg(
            F.min("day").alias("first"), F.date_add(F.max("day"), days - 1).alias("last")
        )
        first, last = span.agg(F.date_sub(F.min("first"), days - 1), F.max("last")).first()
        earlier = _between_days(events.others(spark, key), first, last)
        events.write(faults.join(earlier.select("event_id"), "event_id", "left_anti"), key)
        history = (
            _between_days(events.read(spark), first, last)
            .join(span, ["machine_id", "fault_code"])
            .where(F.col("day").between(F.date_sub("first", days - 1), F.col("last")))
            .drop("first", "last")
        )
        # Days before the batch's own lack part of their window here; other batches raised them.
        raised = M.flag_repeats(history, n, days).join(span, ["machine_id", "fault_code"]).where(
            F.to_date("event_ts").between(F.col("first"), F.col("last"))
        )
        alerts.write(raised.join(alerts.others(spark, key).select("event_id"), "event_id", "left_anti"), key)

    run_batches(log, handle, f"{root}/_checkpoints/fault_alerts")
    return M.flag_repeats(events.read(spark), n, days).join(alerts.read(spark).select("event_id"), "event_id", "left_semi")
