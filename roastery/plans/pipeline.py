"""Ingestion and write-back jobs: silver streams, gold builds, exports, service orders and
streaming aggregates.

Each job returns what it stored, read back from the files. Incremental jobs take a ``target``
folder for their tables and progress: a later call with the same target reads only files that
landed since. Without one, a job starts in a fresh folder below the shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.operators import maintenance as M
from roastery.operators import orders as O
from roastery.operators import quality, star
from roastery.session import new_run_dir
from roastery.sources import writers
from roastery.sources.schemas import SERVICE_ORDERS
from roastery.sources.tables import Tables
from roastery.streaming import events, sales
from roastery.streaming.files import append_new_keys


def silver_sales_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append newly landed sales lines to the silver sales table (declared schema)."""
    tables = sales.SalesTables(target or new_run_dir(spark, "silver_sales_ingest"))
    return sales.ingest_silver(spark, data_dir, tables, "fact_sales_raw")


def silver_store_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append newly landed store files to the silver store table; text kept exactly."""
    tables = sales.SalesTables(target or new_run_dir(spark, "silver_store_ingest"))
    return sales.ingest_silver(spark, data_dir, tables, "dim_store")


def silver_product_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append newly landed product files to the silver product table."""
    tables = sales.SalesTables(target or new_run_dir(spark, "silver_product_ingest"))
    return sales.ingest_silver(spark, data_dir, tables, "dim_product")


def gold_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold sales fact, stored clustered by (store_key, date_key) and replaced whole."""
    t = Tables(spark, data_dir)
    path = f"{new_run_dir(spark, 'gold_fact_build')}/gold/fact_sales"
    gold = star.gold_fact(t.fact_sales_raw, t.dim_product, t.dim_store)
    return writers.clustered_write(gold, path, ["store_key", "date_key"])


def gold_store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote silver stores to the gold store dimension (twenty columns); the gold product
    dimension is replaced beside it with all nine columns."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "gold_store_dimension")
    writers.materialize(star.gold_product_dimension(t.dim_product), f"{run}/gold/dim_product")
    return writers.materialize(star.gold_store_dimension(t.dim_store), f"{run}/gold/dim_store")


def sales_medallion_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raw files -> silver -> gold, incrementally. Row counts of every table written are
    stored beside the tables."""
    tables = sales.SalesTables(target or new_run_dir(spark, "sales_medallion_refresh"))
    gold, _ = sales.refresh(spark, data_dir, tables)
    return gold


def sales_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver sales table from every file landed now, with new stream progress.

    Earlier tables and checkpoints are left where they are; the rebuild always goes to a new
    location, and later incremental runs continue from its checkpoint.
    """
    rebuilt = sales.SalesTables(new_run_dir(spark, "sales_full_refresh"))
    return sales.ingest_silver(spark, data_dir, rebuilt, "fact_sales_raw")


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver sales lines with one folder per store, overwriting the earlier dataset;
    returns the dataset read back (store_key restored from the folder names)."""
    f = Tables(spark, data_dir).fact_sales_raw
    path = f"{new_run_dir(spark, 'partitioned_write')}/silver_sales_by_store"
    return writers.partitioned_write(f, path, ["store_key"]).select(*f.columns)


def file_export(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Export the gold store dimension as one CSV file with a header (replacing an earlier
    export) and return the rows read back under the declared types."""
    store = star.gold_store_dimension(Tables(spark, data_dir).dim_store)
    path = f"{new_run_dir(spark, 'file_export')}/dim_store_export"
    return writers.file_export(store, path, fmt)


def service_order_writeback(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append one pending order per distinct request that has none yet."""
    requests = Tables(spark, data_dir).order_requests
    table = f"{target or new_run_dir(spark, 'service_order_writeback')}/service_orders"
    append_new_keys(O.orders_from_requests(requests), table, ["request_id"])
    return spark.read.schema(SERVICE_ORDERS).parquet(table)


def service_order_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Service orders from the request stream, exactly once per request across restarts."""
    root = target or new_run_dir(spark, "service_order_stream")
    return events.stream_orders(spark, data_dir, root)


def store_daily_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Streaming daily sales per store, kept current across restarts."""
    t = Tables(spark, data_dir)
    root = target or new_run_dir(spark, "store_daily_stream")
    return sales.stream_daily(spark, data_dir, t.dim_product, t.dim_store, root)


def usage_hourly_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Streaming hourly usage per endpoint; replayed log rows count once."""
    root = target or new_run_dir(spark, "usage_hourly_stream")
    return events.stream_usage_hourly(spark, data_dir, root)


def fault_alert_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Streaming repeat-fault alerts, late events included; a restart raises nothing twice."""
    machines = Tables(spark, data_dir).machines
    root = target or new_run_dir(spark, "fault_alert_stream")
    return events.stream_fault_alerts(spark, data_dir, machines, root)


def asset_briefing(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31") -> DataFrame:
    """One briefing row per machine: status, age, last service, fault counts, latest fault,
    latest report and the parts on pending service orders."""
    t = Tables(spark, data_dir)
    files = t.fault_report_files
    reports = docs.extract_fields(docs.raw_reports(docs.first_versions(files.where(docs.name_matches("path")))))
    latest = docs.latest_report(reports.withColumn("machine_id", M.norm_id("machine_id"))).select(
        "machine_id", F.col("source_file").alias("latest_report_file")
    )
    orders = O.orders_from_requests(t.order_requests)
    return M.asset_briefing(t.machines, t.fault_events, latest, O.open_parts(orders), as_of)


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data check of the raw sales lines; failing rows are written to a
    quarantine table with the check name."""
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "sales_quality_report")
    return quality.sales_quality_report(t.fact_sales_raw, t.dim_store, t.dim_product, f"{run}/sales_quarantine")


# --------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above store.

SILVER_SALES_SQL = "SELECT * FROM fact_sales_raw"

SILVER_STORE_SQL = "SELECT * FROM dim_store"

SILVER_PRODUCT_SQL = "SELECT * FROM dim_product"

GOLD_FACT_SQL = """
SELECT f.date_key, f.store_key, f.product_key, f.customer_key, f.quantity_sold,
       p.list_price_usd * f.quantity_sold AS gross_revenue_usd,
       p.list_price_usd * f.quantity_sold / (1 + s.tax_rate) AS net_revenue_usd,
       s.tax_rate * (p.list_price_usd * f.quantity_sold) AS vat_usd,
       p.cost_of_goods_usd * f.quantity_sold AS cost_of_goods_usd
FROM fact_sales_raw f JOIN dim_product p ON p.product_key = f.product_key JOIN dim_store s ON s.store_key = f.store_key
"""

GOLD_STORE_SQL = """
SELECT store_key, store_name, store_type, city, neighborhood_or_channel, is_online, store_area_sqm, seating_capacity,
       num_employees, store_manager, tax_rate, country_name, country_iso2, country_iso3, state_province, state_iso2,
       county_district, postal_code, latitude, longitude
FROM dim_store
"""

SERVICE_ORDERS_SQL = """
SELECT 'SO-' || upper(substr(sha256(request_id), 1, 20)) AS order_id, request_id,
       arg_min_null(machine_id, requested_ts) AS machine_id, min(requested_ts) AS created_ts,
       arg_min_null(fault_code, requested_ts) AS fault_code, arg_min_null(part_id, requested_ts) AS part_id,
       arg_min_null(technician_notes, requested_ts) AS technician_notes, 'pending' AS status
FROM order_requests GROUP BY request_id
"""

STORE_DAILY_SQL = """
SELECT f.store_key, CAST(try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date, COUNT(*) AS line_count,
       CAST(SUM(f.quantity_sold) AS BIGINT) AS quantity, SUM(p.list_price_usd * f.quantity_sold) AS gross_revenue_usd
FROM fact_sales_raw f JOIN dim_product p ON p.product_key = f.product_key JOIN dim_store s ON s.store_key = f.store_key
GROUP BY 1, 2
"""

USAGE_HOURLY_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM endpoint_usage)
SELECT date_trunc('hour', timezone('UTC', request_time)) AS hour, endpoint_name, COUNT(*) AS requests,
       CAST(COALESCE(SUM(input_token_count), 0) AS BIGINT) AS input_tokens,
       CAST(COALESCE(SUM(output_token_count), 0) AS BIGINT) AS output_tokens, max(latency_ms) AS max_latency_ms
FROM r GROUP BY 1, 2
"""

SALES_QUALITY_SQL = """
WITH r AS (SELECT store_key, list(struct_pack(s := try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE,
                                              e := try_strptime(NULLIF(trim(close_date), ''), '%Y-%m-%d')::DATE)) AS rs
           FROM dim_store GROUP BY 1),
f AS (SELECT f.*, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d, r.rs,
             f.product_key IN (SELECT product_key FROM dim_product) AS known_product
      FROM fact_sales_raw f LEFT JOIN r USING (store_key)),
c AS (
  SELECT 'null_customer' AS check_name, COUNT(*) FILTER (WHERE customer_key IS NULL) AS n FROM f
  UNION ALL SELECT 'unknown_customer', COUNT(*) FILTER (WHERE customer_key IS NOT NULL
      AND NOT COALESCE(customer_key - store_key * 100000 BETWEEN 1 AND 2000, false)) FROM f
  UNION ALL SELECT 'unknown_product', COUNT(*) FILTER (WHERE NOT known_product) FROM f
  UNION ALL SELECT 'unknown_store', COUNT(*) FILTER (WHERE rs IS NULL) FROM f
  UNION ALL SELECT 'bad_quantity', COUNT(*) FILTER (WHERE quantity_sold IS NULL OR quantity_sold <= 0) FROM f
  UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM fact_sales_raw) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_sales_raw))
  UNION ALL SELECT 'outside_active_range', COUNT(*) FILTER (WHERE rs IS NOT NULL AND NOT COALESCE(
      len(list_filter(rs, lambda x: (x.s IS NULL OR d >= x.s) AND (x.e IS NULL OR d <= x.e))) > 0, false)) FROM f
  UNION ALL SELECT 'late_arrival', COUNT(*) FILTER (WHERE timezone('UTC', landed_at) > CAST(d AS TIMESTAMP) + INTERVAL 2 DAY) FROM f)
SELECT check_name, CAST(n AS BIGINT) AS failing_rows FROM c
"""
