"""Jobs over the fault log, the technicians' reports and the service orders together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import fleet
from roastery.operators.orders import orders_from_requests
from roastery.plans.documents import current_report_files
from roastery.plans.maintenance import FAULTS_SQL
from roastery.session import new_run_dir
from roastery.sources import writers
from roastery.sources.tables import Tables
from roastery.streaming.files import landed_stream
from roastery.streaming.report_orders import stream_report_orders


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.full_reports(current_report_files(spark, data_dir))


def report_fault_match(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Which logged fault each report describes. The faults that no report describes are stored beside the
    matches, in ``target`` or a fresh folder."""
    root = target or new_run_dir(spark, "report_fault_match")
    faults = Tables(spark, data_dir).fault_events
    matches = writers.materialize(fleet.match_reports(_reports(spark, data_dir), faults), f"{root}/report_faults")
    writers.write_table(fleet.faults_without_report(faults, matches), f"{root}/faults_without_report")
    return matches


def machine_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with an open fault per machine and month, and their share of the month."""
    t = Tables(spark, data_dir)
    return fleet.machine_uptime(t.machines, t.fault_events)


#: Time is cut at every start and end of a fault; a stretch counts if any fault covers it.
MACHINE_UPTIME_SQL = FAULTS_SQL + """
, months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
g AS (SELECT machine_id, month, greatest(CAST(month AS TIMESTAMP), CAST(install_date AS TIMESTAMP)) AS a, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS b
      FROM mach, months WHERE last_day(month) >= install_date),
o AS (SELECT machine_id, timezone('UTC', event_ts) AS s, COALESCE(timezone('UTC', resolved_ts), CASE WHEN resolved = false THEN TIMESTAMP '2027-01-01' END) AS e FROM f),
c AS (SELECT g.machine_id, month, greatest(a, s) AS s, least(b, e) AS e FROM g JOIN o ON o.machine_id = g.machine_id AND s < b AND e > a WHERE e >= s),
cuts AS (SELECT machine_id, month, s AS t FROM c UNION SELECT machine_id, month, e FROM c),
stretches AS (SELECT *, lead(t) OVER (PARTITION BY machine_id, month ORDER BY t) AS u FROM cuts),
covered AS (SELECT machine_id, month, SUM(epoch_us(u) - epoch_us(t)) / 3.6e9 AS h FROM stretches x
            WHERE EXISTS (SELECT 1 FROM c WHERE c.machine_id = x.machine_id AND c.month = x.month AND c.s <= x.t AND c.e >= x.u) GROUP BY 1, 2)
SELECT machine_id, month, (epoch_us(b) - epoch_us(a)) / 3.6e9, COALESCE(h, 0), COALESCE(h, 0) / ((epoch_us(b) - epoch_us(a)) / 3.6e9)
FROM g LEFT JOIN covered USING (machine_id, month)
"""


def machine_timeline(spark: SparkSession, data_dir: str, machine: str | None = None) -> DataFrame:
    """One chronological history per machine, for one machine or all."""
    t = Tables(spark, data_dir)
    return fleet.machine_timeline(t.machines, t.fault_events, _reports(spark, data_dir), orders_from_requests(t.order_requests), machine)


def pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure readings of each machine's reports: the latest, their slope, and the parts named last."""
    return fleet.pressure_trend(_reports(spark, data_dir))


def visit_parts_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts to bring to each location for the open faults of its machines."""
    t = Tables(spark, data_dir)
    return fleet.visit_parts(t.machines, t.fault_events, _reports(spark, data_dir), orders_from_requests(t.order_requests))


def report_order_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Order every part that incoming reports name for their machines, once. Calls with the same ``target``
    continue from what is stored there."""
    t = Tables(spark, data_dir)
    root = target or new_run_dir(spark, "report_order_stream")
    return stream_report_orders(landed_stream(spark, data_dir, "fault_report_files"), t.machines, t.order_requests, root)
