"""Streams fed in pieces, with a restart after each piece, end equal to the batch result;
replayed input adds nothing."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from roastery.operators import maintenance as M
from roastery.operators import star
from roastery.operators.orders import orders_from_requests
from roastery.plans import documents
from roastery.streaming import documents as pipeline
from roastery.streaming import events, sales
from roastery.streaming.files import landed_stream


def land_in_pieces(spark, src_dir, name, order_col, pieces=3):
    """Copy one stored table into a fresh landing folder as ``pieces`` files in
    ``order_col`` order; returns (landing dir, function landing piece i)."""
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    bounds = df.select(F.percentile_approx(order_col, [i / pieces for i in range(1, pieces)], 10000)).first()[0]
    edges = [None, *bounds, None]

    def land_piece(i):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= F.lit(edges[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{land}/{name}.parquet/piece={i}")

    return land, land_piece


def same_bag(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


def test_silver_sales_in_pieces_equals_batch(spark, small_dir):
    land, put = land_in_pieces(spark, small_dir, "fact_sales_raw", "landed_at")
    tables = sales.SalesTables(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for i in range(3):
        put(i)
        sales.ingest_silver(spark, land, tables, "fact_sales_raw")
    again = sales.ingest_silver(spark, land, tables, "fact_sales_raw")
    want = spark.read.parquet(f"{small_dir}/fact_sales_raw.parquet")
    assert same_bag(rows_of_spark(again.select(*want.columns)), rows_of_spark(want))


def test_store_daily_stream_in_pieces_equals_batch(spark, small_dir):
    land, put = land_in_pieces(spark, small_dir, "fact_sales_raw", "landed_at")
    product = spark.read.parquet(f"{small_dir}/dim_product.parquet")
    store = spark.read.parquet(f"{small_dir}/dim_store.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        put(i)
        out = sales.stream_daily(spark, land, product, store, root)
    fact = spark.read.parquet(f"{small_dir}/fact_sales_raw.parquet")
    want = sales.daily_partials(fact, product, store)
    got = {(r.store_key, r.date): r for r in out.collect()}
    exp = {(r.store_key, r.date): r for r in want.collect()}
    assert set(got) == set(exp)
    for k, r in exp.items():
        assert (got[k].line_count, got[k].quantity) == (r.line_count, r.quantity)
        assert abs((got[k].gross_revenue_usd or 0) - (r.gross_revenue_usd or 0)) < 1e-6


def test_orders_stream_in_pieces_creates_each_order_once(spark, small_dir):
    land, put = land_in_pieces(spark, small_dir, "order_requests", "requested_ts")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        put(i)
        out = events.stream_orders(spark, land, root)
        out = events.stream_orders(spark, land, root)
    req = spark.read.parquet(f"{small_dir}/order_requests.parquet")
    got = {r.request_id: r for r in out.collect()}
    want = {r.request_id: r for r in orders_from_requests(req).collect()}
    assert out.count() == len(got) == len(want)
    for k, r in want.items():
        assert (got[k].order_id, got[k].created_ts, got[k].part_id) == (r.order_id, r.created_ts, r.part_id)


def test_fault_alerts_in_pieces_equal_batch(spark, small_dir):
    land, put = land_in_pieces(spark, small_dir, "fault_events", "ingest_ts", pieces=4)
    machines = spark.read.parquet(f"{small_dir}/machines.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(4):
        put(i)
        out = events.stream_fault_alerts(spark, land, machines, root)
    faults = spark.read.parquet(f"{small_dir}/fault_events.parquet")
    want = {(r.event_id, r.window_count) for r in M.repeat_faults(machines, faults).collect()}
    got = {(r.event_id, r.window_count) for r in out.collect()}
    assert got == want


def test_usage_hourly_stream_counts_replays_once(spark, small_dir):
    land, put = land_in_pieces(spark, small_dir, "endpoint_usage", "request_time")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        put(i)
        out = events.stream_usage_hourly(spark, land, root)
    log = spark.read.parquet(f"{small_dir}/endpoint_usage.parquet").dropDuplicates(["request_id"])
    want = log.groupBy(F.date_trunc("hour", "request_time").alias("hour"), "endpoint_name").agg(F.count(F.lit(1)).alias("n"))
    assert {(r.hour, r.endpoint_name, r.n) for r in want.collect()} == {
        (r.hour, r.endpoint_name, r.requests) for r in out.collect()
    }


def test_streams_that_lost_their_checkpoint_add_nothing(spark, small_dir):
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("machines", "dim_product", "dim_store")}
    jobs = {
        "orders": lambda root: events.stream_orders(spark, small_dir, root),
        "usage": lambda root: events.stream_usage_hourly(spark, small_dir, root),
        "alerts": lambda root: events.stream_fault_alerts(spark, small_dir, t["machines"], root),
        "daily": lambda root: sales.stream_daily(spark, small_dir, t["dim_product"], t["dim_store"], root).drop("gross_revenue_usd"),
    }
    for name, job in jobs.items():
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        want = rows_of_spark(job(root))
        without = f"{root}-copy"
        shutil.copytree(root, without, ignore=shutil.ignore_patterns("_checkpoints"))
        assert want and same_bag(rows_of_spark(job(without)), want), name


def test_report_pipeline_new_file_and_rewrite(spark):
    # Made-up report files for the test.
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "path string, modification_time timestamp, length bigint, content binary"
    t0 = dt.datetime(2026, 1, 1)

    def put(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{land}/fault_report_files.parquet/piece={i}")

    tables = pipeline.ReportTables(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    put(0, [("/l/a.pdf", t0, 5, bytearray(b"Machine ID: A1")), ("/l/b.txt", t0, 5, bytearray(b"Machine ID: B1"))])
    first = pipeline.run_incremental(spark, landed_stream(spark, land, "fault_report_files"), tables)
    assert [(r.source_file, r.machine_id) for r in first.collect()] == [("a.pdf", "A1")]
    put(1, [("/l/c.pdf", t0, 5, bytearray(b"Machine ID: C1")),
            ("/l/a.pdf", t0 + dt.timedelta(days=1), 5, bytearray(b"Machine ID: A2"))])
    second = pipeline.run_incremental(spark, landed_stream(spark, land, "fault_report_files"), tables)
    assert sorted((r.source_file, r.machine_id) for r in second.collect()) == [("a.pdf", "A1"), ("c.pdf", "C1")]
    third = pipeline.run_incremental(spark, landed_stream(spark, land, "fault_report_files"), tables)
    assert third.count() == 2
    raw = pipeline.read_raw(spark, tables)
    assert raw.count() == 2


def test_warehouse_names_finished_tables_only_and_carries_on_after_a_rebuild(spark, monkeypatch):
    # Made-up report files for the test.
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = pipeline.ReportWarehouse(root)

    def put(piece, *files):
        rows = [(path, dt.datetime(2026, 1, day), len(text), bytearray(text.encode())) for path, day, text in files]
        spark.createDataFrame(rows, pipeline.LISTING_SCHEMA).coalesce(1).write.parquet(f"{land}/fault_report_files.parquet/piece={piece}")

    listing = lambda: landed_stream(spark, land, "fault_report_files")
    stored = lambda: sorted((r.path, r.machine_id, r.run) for r in pipeline.structured_rows(spark, warehouse.current(spark)).collect())
    assert warehouse.current(spark) is None
    put(0, ("/a.pdf", 3, "Machine ID: A3"), ("/a.pdf", 1, "Machine ID: A1"), ("/b.txt", 1, "Machine ID: B"))
    warehouse.update(spark, listing(), run=1)
    put(1, ("/a.pdf", 5, "Machine ID: A5"), ("/c.pdf", 5, "Machine ID: C5"))
    warehouse.update(spark, listing(), run=2)
    assert stored() == [("/a.pdf", "A1", 1), ("/c.pdf", "C5", 2)]
    before = warehouse.current(spark)
    with monkeypatch.context() as patched:  # a rebuild that fails half-way changes nothing for readers
        patched.setattr(pipeline, "extract_structured", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.rebuild(spark, listing(), run=3)
    assert warehouse.current(spark) == before
    warehouse.rebuild(spark, listing(), run=3)
    assert warehouse.current(spark) != before and stored() == [("/a.pdf", "A5", 3), ("/c.pdf", "C5", 3)]
    put(2, ("/a.pdf", 9, "Machine ID: A9"), ("/d.pdf", 9, "Machine ID: D9"))
    for run in (4, 5):
        warehouse.update(spark, listing(), run)
        assert stored() == [("/a.pdf", "A5", 3), ("/c.pdf", "C5", 3), ("/d.pdf", "D9", 4)]


def test_report_jobs_continue_in_their_target(spark, small_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = rows_of_spark(documents.fault_report_incremental(spark, small_dir, target))
    assert first and same_bag(rows_of_spark(documents.fault_report_incremental(spark, small_dir, target)), first)
    assert same_bag([r[:-1] for r in first], [r[:-1] for r in rows_of_spark(documents.structured_reports(spark, small_dir))])


def test_gold_from_silver_matches_direct_build(spark, small_dir):
    tables = sales.SalesTables(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    gold, counts = sales.refresh(spark, small_dir, tables, "first")
    gold2, counts2 = sales.refresh(spark, small_dir, tables, "rerun")
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("fact_sales_raw", "dim_product", "dim_store")}
    want = star.gold_fact(t["fact_sales_raw"], t["dim_product"], t["dim_store"])
    assert same_bag(rows_of_spark(gold2), rows_of_spark(want))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, counts2.collect()))
