"""Cases that the stored tables do not hold: shared file names, odd white space, many tied latencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.operators import usage
from roastery.plans import sales
from roastery.streaming import documents as reports


def test_two_folders_with_one_file_name_give_two_reports(spark, tmp_path):
    for year, machine in (("2025", "EM-1"), ("2026", "EM-2")):
        (tmp_path / "in" / year).mkdir(parents=True)
        (tmp_path / "in" / year / "r.pdf").write_text(f"Report\nMachine ID: {machine}\n")
    listing = reports.binary_file_listing(spark, str(tmp_path / "in"))
    got = reports.run_incremental(spark, listing, reports.ReportTables(str(tmp_path / "out")))
    assert sorted((r.source_file, r.machine_id) for r in got.collect()) == [("r.pdf", "EM-1"), ("r.pdf", "EM-2")]


def test_white_space_of_any_kind_is_trimmed(spark):
    texts = {"a": "\n\t<html><p>Machine ID: A</p></html>", "b": " x\t\n\t\n y", "c": "Machine\nID: C"}
    files = spark.createDataFrame([(k, v) for k, v in texts.items()], "path string, text string")
    files = files.select("path", F.col("text").cast("binary").alias("content"), F.lit(None).cast("timestamp").alias("modification_time"))
    raw = docs.raw_reports(files)
    assert {r.source_file: r.raw_text for r in raw.collect()} == {"a": "Machine ID: A", "b": "x\ny", "c": "Machine\nID: C"}
    assert {r.source_file: r.machine_id for r in docs.extract_fields(raw).collect()} == {"a": "A", "b": None, "c": None}


def test_latency_percentiles_are_exact_for_large_tied_groups(spark):
    # 5,100 requests take 100 ms and 4,920 take 200 ms: half of all lie nearest to 100 ms.
    log = spark.range(10_020).select(
        F.col("id").cast("string").alias("request_id"), F.lit("chat").alias("endpoint_name"),
        F.lit(datetime(2026, 5, 1, 12)).alias("request_time"),
        F.when(F.col("id") < 5_100, 100).otherwise(200).cast("long").alias("latency_ms"),
    )
    row = usage.latency_percentiles(log).first()
    assert (row.calls, row.p50_latency_ms, row.p95_latency_ms) == (10_020, 100, 200)


def test_day_bounds_reach_the_scan(spark, small_dir):
    for job in (sales.default_period, sales.profit_by_month, sales.top_store):
        plan = job(spark, small_dir)._jdf.queryExecution().toString()
        assert "GreaterThanOrEqual(date_key" in plan and "LessThanOrEqual(date_key" in plan


def test_undated_sales_have_no_previous_day(spark, small_dir):
    model = sales.model(spark, small_dir)
    key = F.when(F.col("store_key") == 1, F.lit(99999999)).otherwise(F.col("date_key")).cast("int")
    model.fact = model.fact.withColumn("date_key", key)
    rows = model.previous_day(["store_key"]).where("date is null").collect()
    assert rows and all(r.total_gross_revenue_usd_previous_day is None for r in rows)
