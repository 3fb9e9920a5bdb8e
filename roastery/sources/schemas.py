"""Declared schemas of the landing tables. Readers never infer types.

Postal codes and store dates stay text so leading zeros and empty strings survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
}


def columns(spec: str) -> StructType:
    """A flat schema from "name TYPE, name TYPE, ..." with the primitive types above.

    Built without a Spark session, so the schemas can be imported anywhere.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


FACT_SALES_RAW = columns(
    "date_key INT, store_key BIGINT, product_key BIGINT, customer_key BIGINT, "
    "quantity_sold INT, launch_ramp_factor DOUBLE, txn_seq INT, landed_at TIMESTAMP"
)

DIM_STORE = columns(
    "store_key BIGINT, store_name STRING, store_type STRING, city STRING, "
    "neighborhood_or_channel STRING, open_date STRING, close_date STRING, is_online BOOLEAN, "
    "store_area_sqm DOUBLE, seating_capacity INT, num_employees INT, store_manager STRING, "
    "tax_rate DOUBLE, country_name STRING, country_iso2 STRING, country_iso3 STRING, "
    "state_province STRING, state_iso2 STRING, county_district STRING, postal_code STRING, "
    "latitude DOUBLE, longitude DOUBLE"
)

DIM_PRODUCT = columns(
    "product_key BIGINT, product_name STRING, product_category STRING, "
    "product_subcategory STRING, is_beans BOOLEAN, available_in_store BOOLEAN, "
    "available_online BOOLEAN, list_price_usd DOUBLE, cost_of_goods_usd DOUBLE"
)

HOLIDAYS = columns("holiday_date DATE, holiday_name STRING")

MACHINES = columns(
    "machine_id STRING, location_name STRING, machine_model STRING, manufacturer STRING, "
    "install_date DATE, last_service DATE, status STRING"
)

FAULT_EVENTS = columns(
    "event_id STRING, machine_id STRING, event_ts TIMESTAMP, fault_code STRING, "
    "fault_desc STRING, severity STRING, resolved BOOLEAN, resolved_ts TIMESTAMP, "
    "technician_id STRING, ingest_ts TIMESTAMP"
)

#: The listing a binary-file reader produces for the fault-report landing folder.
FAULT_REPORT_FILES = columns(
    "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
)

ORDER_REQUESTS = columns(
    "request_id STRING, machine_id STRING, fault_code STRING, part_id STRING, "
    "technician_notes STRING, requested_ts TIMESTAMP, requester STRING"
)

ENDPOINT_USAGE = columns(
    "request_id STRING, request_time TIMESTAMP, requester STRING, endpoint_name STRING, "
    "input_token_count BIGINT, output_token_count BIGINT, latency_ms BIGINT, tag STRING"
)

TRACE_SPANS = columns(
    "span_id BIGINT, trace_id BIGINT, parent_id BIGINT, tool STRING, start_ts TIMESTAMP, "
    "end_ts TIMESTAMP, input STRING, output STRING, state STRING"
)

TRACE_RATINGS = columns(
    "rating_id BIGINT, trace_id BIGINT, reviewer STRING, name STRING, value STRING, "
    "comment STRING, rated_ts TIMESTAMP"
)

AGENT_SOURCES = columns("source_name STRING, kind STRING, description STRING")

SERVICE_ORDERS = columns(
    "order_id STRING, request_id STRING, machine_id STRING, created_ts TIMESTAMP, "
    "fault_code STRING, part_id STRING, technician_notes STRING, status STRING"
)

BY_NAME = {
    "fact_sales_raw": FACT_SALES_RAW,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "holidays": HOLIDAYS,
    "machines": MACHINES,
    "fault_events": FAULT_EVENTS,
    "fault_report_files": FAULT_REPORT_FILES,
    "order_requests": ORDER_REQUESTS,
    "endpoint_usage": ENDPOINT_USAGE,
    "trace_spans": TRACE_SPANS,
    "trace_ratings": TRACE_RATINGS,
    "agent_sources": AGENT_SOURCES,
}
