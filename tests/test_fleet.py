"""Reports, faults and orders together: compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of_sql
from roastery.operators import documents as docs
from roastery.operators import fleet
from roastery.operators.orders import orders_from_requests
from roastery.plans import fleet as jobs
from roastery.plans.documents import current_report_files
from roastery.sources.tables import Tables

FAULTS_SQL = """
SELECT DISTINCT event_id, upper(trim(machine_id)), upper(trim(fault_code)), timezone('UTC', event_ts), resolved FROM fault_events
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    reports = fleet.full_reports(current_report_files(spark, folder)).collect()
    faults = {r[0]: r[1:] for r in rows_of_sql(folder, FAULTS_SQL)}
    machines = dict(rows_of_sql(folder, "SELECT DISTINCT machine_id, location_name FROM machines"))
    orders = orders_from_requests(Tables(spark, folder).order_requests).collect()
    return folder, reports, faults, machines, orders


def first_versions(files):
    return docs.first_versions(files.where(docs.name_matches("path")))


def described(reports, faults):
    """The fault of each report, found by looking at all faults."""
    found = {}
    for r in reports:
        if None in (r.machine_id, r.fault_code, r.report_day):
            found[r.path] = ("incomplete", None, None)
            continue
        near = [
            (ts, event, (r.report_day - ts.date()).days)
            for event, (machine, code, ts, _) in faults.items()
            if (machine, code) == (r.machine_id, r.fault_code) and 0 <= (r.report_day - ts.date()).days <= 7
        ]
        found[r.path] = ("matched", *max(near)[1:]) if near else ("not logged", None, None)
    return found


def test_each_report_is_matched_with_the_latest_fault(spark, tables, tmp_path):
    folder, reports, faults, _, _ = tables
    got = jobs.report_fault_match(spark, folder, str(tmp_path)).collect()
    want = described(reports, faults)
    assert {r.path: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {outcome for outcome, *_ in want.values()} >= {"matched", "incomplete"}
    left = {r.event_id for r in spark.read.parquet(f"{tmp_path}/faults_without_report").collect()}
    assert left == set(faults) - {event for _, event, _ in want.values()}


def test_readings_are_whole_numbers_before_bar(spark):
    text = "9 bar, 8.5bar 7 BAR; v9 bar x-3 bar 1,5 bar 6 bars .5 bar 4  bar 1.2.3 bar\n10.25 bar"
    one = spark.createDataFrame([(text,)], "t string").select(F.regexp_extract_all("t", F.lit(fleet.READING_RE), 1)).first()[0]
    assert one == ["9", "8.5", "7", "10.25"]


def test_timeline_holds_every_entry_in_order(spark, tables):
    folder, reports, faults, machines, orders = tables
    want = defaultdict(list)
    for machine, installed, serviced in rows_of_sql(folder, "SELECT DISTINCT machine_id, install_date, last_service FROM machines"):
        want[machine].append((installed, "installed", "", None))
        want[machine] += [(serviced, "serviced", "", None)] if serviced else []
    logged = [(f[0], f[2].date(), "fault", event, f[1]) for event, f in faults.items()]
    logged += [(r.machine_id, r.report_day, "report", r.path, r.fault_code) for r in reports]
    logged += [((o.machine_id or "").strip().upper(), o.created_ts.date(), "order", o.request_id, o.fault_code.strip().upper()) for o in orders]
    for machine, *entry in logged:
        if machine in machines:
            want[machine].append(tuple(entry))
    rows = {
        (machine, n, day, kind, entry or None, code)
        for machine, own in want.items()
        for n, (day, kind, entry, code) in enumerate(sorted(own, key=lambda e: (e[0] is None, e[0] or dt.date.min, *e[1:3])), 1)
    }
    got = [tuple(r) for r in jobs.machine_timeline(spark, folder).collect()]
    assert set(got) == rows and len(got) == len(rows)
    machine = max(want, key=lambda m: len(want[m]))
    one = jobs.machine_timeline(spark, folder, f" {machine.lower()} ").collect()
    assert {tuple(r) for r in one} == {r for r in rows if r[0] == machine}
