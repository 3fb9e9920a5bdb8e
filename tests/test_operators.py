"""Hand-worked cases for maintenance, traces, metrics, orders, loads and exports, with
small rows built here (including odd rows), plus accuracy checks of the approximate jobs."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from roastery.operators import maintenance as M
from roastery.operators import orders as O
from roastery.operators import star
from roastery.operators.metrics import MetricModel
from roastery.plans import assistant, sales
from roastery.sources import writers
from roastery.sources.gold_fact import GoldFact
from roastery.sources.schemas import FAULT_EVENTS, MACHINES
from roastery.streaming.files import append_new_keys

TS = dt.datetime(2026, 7, 1, 9, 0, 0)


def machines(spark, ids=("EM-1", "EM-2", "EM-3")):
    return spark.createDataFrame(
        [(m, "Loc", "Model", "Maker", dt.date(2020, 1, 1), None, " Degraded ") for m in ids], MACHINES
    )


def fault(event_id, machine, code, day, resolved=False, severity="high"):
    return (event_id, machine, TS.replace(day=day), code, "desc", severity, resolved, None, "T1", TS)


def test_repeat_faults_three_within_18_days(spark):
    f = spark.createDataFrame(
        [fault("E1", "EM-1", "P-14", 1), fault("E2", " em-1 ", "p-14", 10), fault("E3", "EM-1", "P-14", 18),
         fault("E3", "EM-1", "P-14", 18), fault("E4", "EM-9", "P-14", 18), fault("E5", None, "P-14", 18)],
        FAULT_EVENTS,
    )
    out = M.repeat_faults(machines(spark), f).collect()
    assert [(r.event_id, r.window_count) for r in out] == [("E3", 3)]


def test_unresolved_and_attention(spark):
    f = spark.createDataFrame(
        [fault("E1", "EM-1", "P-14", 1, False, "Critical"), fault("E2", "EM-1", "B-10", 2, None),
         fault("E3", "EM-2", "P-14", 3, True)],
        FAULT_EVENTS,
    )
    m = machines(spark)
    counts = {r.machine_id: r.unresolved_count for r in M.unresolved_counts(m, f).collect()}
    assert counts == {"EM-1": 1, "EM-2": 0, "EM-3": 0}
    ranked = M.attention_ranking(m, f, k=2).collect()
    assert [(r.rank, r.machine_id, r.reason, r.worst_open_severity) for r in ranked] == [
        (1, "EM-1", "open fault and status", "critical"),
        (2, "EM-2", "status", None),
    ]


def test_similar_assets_jaccard(spark):
    f = spark.createDataFrame(
        [fault("E1", "EM-1", "A-01", 1), fault("E2", "EM-1", "B-02", 1), fault("E3", "EM-2", "A-01", 1),
         fault("E4", "EM-2", "C-03", 1), fault("E5", "EM-3", "D-04", 1)],
        FAULT_EVENTS,
    )
    out = {r.machine_id: (r.shared_codes, r.jaccard) for r in M.similar_assets(machines(spark), f, "EM-1").collect()}
    assert out == {"EM-2": (1, pytest.approx(1 / 3))}


def test_previous_day_gap_is_not_bridged(spark):
    # Made-up sales lines: gross 1, 2 and 4 on 1, 2 and 4 January.
    fact = spark.createDataFrame(
        [(20240101, 1, 1, None, 1), (20240102, 1, 1, None, 2), (20240104, 1, 1, None, 4)],
        "date_key int, store_key bigint, product_key bigint, customer_key bigint, quantity_sold int",
    )
    product = spark.createDataFrame([(1, "p", "c", "s", 1.0, 0.5)],
                                    "product_key bigint, product_name string, product_category string, "
                                    "product_subcategory string, list_price_usd double, cost_of_goods_usd double")
    store = spark.createDataFrame([(1, "s", "t", "x", False, 0.0, 0.0, 0.0)],
                                  "store_key bigint, store_name string, store_type string, city string, "
                                  "is_online boolean, tax_rate double, latitude double, longitude double")
    out = MetricModel(fact, product, store).previous_day(["store_key"]).orderBy("date").collect()
    assert [r.total_gross_revenue_usd_previous_day for r in out] == [None, 1.0, None]
    ask = lambda dims, **filters: MetricModel(fact, product, store).query(
        dims, ["orders", "total_gross_revenue_usd_previous_day", "total_gross_revenue_usd_previous_day_diff"], **filters
    ).sort(F.lit(1), *dims).collect()
    assert [tuple(r) for r in ask(["date_day", "store_key"])] == [(1, 1, 1, None, None), (2, 1, 1, 1.0, 1.0), (4, 1, 1, None, None)]
    assert [tuple(r) for r in ask(["date_month"])] == [(1, 3, None, None)]
    second = (dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert [tuple(r) for r in ask(["date_year", "store_city"], dates=second)] == [(2024, "x", 1, 1.0, 1.0)]
    assert [tuple(r) for r in ask([], dates=second)] == [(1, 1.0, 1.0)]
    assert ask(["store_key"], where=F.col("store_key") == 2) == []
    month = MetricModel(fact, product, store).semiadditive_last(
        ["store_key"], {"month": lambda d: F.month(d)}
    ).first()
    assert (month.total_gross_revenue_usd, month.total_gross_revenue_usd_previous_day,
            month.total_gross_revenue_usd_previous_day_diff) == (7.0, None, None)


def test_service_orders_replay_adds_nothing(spark):
    # Made-up order requests: one replayed later with the same id, notes with SQL-like text.
    t = [TS, TS + dt.timedelta(hours=1)]
    req = spark.createDataFrame(
        [("R1", "EM-1", "P-14", "PART-1", "'; DROP TABLE x; --", t[1], "a"),
         ("R1", "EM-1", "P-14", "PART-1", "'; DROP TABLE x; --", t[0], "a"),
         ("R2", None, "B-10", "PART-2", None, t[0], "b")],
        "request_id string, machine_id string, fault_code string, part_id string, technician_notes string, "
        "requested_ts timestamp, requester string",
    )
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    for _ in range(3):
        append_new_keys(O.orders_from_requests(req), table, ["request_id"])
    rows = {r.request_id: r for r in spark.read.parquet(table).collect()}
    assert set(rows) == {"R1", "R2"}
    assert rows["R1"].created_ts == t[0] and rows["R1"].technician_notes == "'; DROP TABLE x; --"
    assert rows["R1"].order_id.startswith("SO-") and rows["R1"].order_id != rows["R2"].order_id
    assert rows["R2"].status == "pending" and rows["R2"].machine_id is None


def test_typed_load_fails_whole_on_null_required(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "load")
    good = machines(spark)
    bad = good.unionByName(machines(spark, (None,)))
    with pytest.raises(ValueError):
        writers.typed_table_load(spark, {"other": (good, []), "machines": (bad, ["machine_id"])}, root)
    assert not os.path.exists(root)


def test_file_export_rejects_unknown_format(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "x")
    with pytest.raises(ValueError):
        writers.file_export(machines(spark), path, "xlsx")
    assert not os.path.exists(path)


def test_file_export_keeps_text(spark):
    df = spark.createDataFrame([("01234", "  padded ", "", None, "Zürich")], "a string, b string, c string, d string, e string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "x")
    back = writers.file_export(df, path, "csv").collect()
    assert [tuple(r) for r in back] == [("01234", "  padded ", "", None, "Zürich")]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_approx_distinct_customers_within_five_percent(spark, sf_dir):
    got = {(r.store_key, r.year, r.month): (r.line_count, r.approx_customers) for r in sales.approx_distinct_customers(spark, sf_dir).collect()}
    f = spark.read.parquet(f"{sf_dir}/fact_sales_raw.parquet")
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    exact = f.groupBy("store_key", F.year(d).alias("y"), F.month(d).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("c")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, approx = got[(r.store_key, r.y, r.m)]
        assert n == r.n
        assert abs(approx - r.c) <= 0.05 * r.c


def test_latency_percentiles_rank_error(spark, sf_dir):
    got = {(r.endpoint_name, r.day): r for r in assistant.usage_latency_percentiles(spark, sf_dir).collect()}
    log = spark.read.parquet(f"{sf_dir}/endpoint_usage.parquet").dropDuplicates(["request_id"]).where("latency_ms IS NOT NULL")
    groups = {}
    for r in log.select("endpoint_name", F.to_date("request_time").alias("day"), "latency_ms").collect():
        groups.setdefault((r.endpoint_name, r.day), []).append(r.latency_ms)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].calls == n
        for q, v in ((0.5, got[key].p50_latency_ms), (0.95, got[key].p95_latency_ms)):
            frac = sum(1 for x in values if x <= v) / n
            ok = abs(frac - q) <= 0.01 or all(abs(sum(1 for x in values if x <= y) / n - q) >= abs(frac - q) for y in values)
            assert ok, (key, q, v)


def test_forecast_backtest_covers_held_out_days(spark, small_dir):
    from roastery.plans import series as plans_series

    out = plans_series.volume_forecast_accuracy(spark, small_dir).collect()
    assert out
    assert all(1 <= r.days <= 28 and r.mean_abs_error >= 0 for r in out)


def test_adjust_series_takes_each_stores_own_parameters(spark):
    import datetime as dt

    from roastery.operators import series

    monday = dt.date(2015, 6, 1)
    days = spark.createDataFrame([(k, monday, 1000) for k in (1, 2, 3)], "store_key long, date date, quantity long")
    store = spark.createDataFrame([(k, "2010-01-01", None) for k in (1, 2, 3)], "store_key long, open_date string, close_date string")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    params = spark.createDataFrame(
        [(1, 1, [0.5] * 7, {"summer": 3.0}), (2, 2, None, None)],
        "store_key long, noise_seed int, weekday_weights array<double>, season_weights map<string,double>",
    )
    names = ("day_of_week_factor", "seasonality_factor", "random_factor")
    rows = series.adjust_series(days, store, holidays, params, factor_names=names).collect()
    got = {r.store_key: r for r in rows}
    assert [(got[k].day_of_week_factor, got[k].seasonality_factor) for k in (1, 2, 3)] == [(0.5, 3.0), (0.95, 1.1), (0.95, 1.1)]
    same_seed = series.adjust_series(days, store, holidays, factor_names=names).collect()
    default = {r.store_key: r.random_factor for r in same_seed}
    assert got[1].random_factor == default[1] and got[3].random_factor == default[3] and got[2].random_factor != default[2]


def test_report_shows_each_measure_in_its_format(spark, small_dir):
    # Orders have no decimals, quantities are written in full, money has two decimals.
    patterns = {"total_orders": r"\d{1,3}[KMB]?", "total_quantity_sold": r"-?\d+"}
    rows = sales.metric_report(spark, small_dir).collect()
    assert {r.measure for r in rows} == set(sales.REPORTED) and {r.grain for r in rows} == {"day", "month", "fiscal_year"}
    for r in rows:
        if r.value is None:
            assert r.display is None
        else:
            assert re.fullmatch(patterns.get(r.measure, r"-?\$\d+\.\d\d[KMB]?"), r.display), r


def test_gold_fact_follows_new_lines_and_corrections(spark, small_dir, monkeypatch):
    t = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("fact_sales_raw", "dim_product", "dim_store")}
    lines, product, store = t["fact_sales_raw"], t["dim_product"], t["dim_store"]
    old, new = lines.where("landed_at < '2024-01-01'"), lines.where("landed_at >= '2024-01-01'")
    gold = GoldFact(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    same = lambda got, *dims: assert_same_rows(rows_of_spark(got), rows_of_spark(star.gold_fact(*dims)))
    same(gold.refresh(old, old.limit(0), product, store), old, product, store)
    # Unreadable earlier lines show that new lines don't cause them to be read.
    unreadable = old.withColumn("quantity_sold", F.raise_error(F.lit("read")).cast("int"))
    same(gold.refresh(new, unreadable, product, store), lines, product, store)
    first_two = gold.layers(spark)
    dearer = product.withColumn("list_price_usd", F.when(F.col("product_key") < 5, 9.5).otherwise(F.col("list_price_usd")))
    fewer = store.where("store_key <> 3")
    same(gold.refresh(lines.limit(0), lines, dearer, fewer), lines, dearer, fewer)
    same(gold.refresh(lines.limit(0), lines, product, store), lines, product, store)
    same(gold.read(spark, first_two), lines, product, store)
    with monkeypatch.context() as patched:  # a refresh that fails half-way changes nothing for readers
        patched.setattr("roastery.sources.gold_fact.create_marker", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gold.refresh(lines, lines, dearer, store)
    same(gold.read(spark), lines, product, store)


def test_rows_along_a_curve_are_near_in_each_key(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") % 200).alias("a"), F.expr("date_add(DATE '2020-01-01', int(id / 200))").alias("b"))
    rows = rows.unionByName(spark.createDataFrame([(None, None)], rows.schema))
    stored = writers.clustered_write(rows, str(tmp_path / "t"), ["a", "b"], partitions=16, along_curve=True)
    assert stored.count() == 40_001
    files = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in "ab" for n, f in (("min", F.min), ("max", F.max))])
    for key, value in (("a", "100"), ("b", "DATE '2020-04-10'")):
        assert files.where(f"{value} BETWEEN min_{key} AND max_{key}").count() <= 8 < files.count()


def test_files_are_written_by_tasks_and_replaced_whole(spark, tmp_path):
    # Made-up file contents.
    schema = "path string, content binary"
    files = [("/in/a.pdf", bytearray(b"one")), ("b.pdf", None), ("in/deep/c.txt", bytearray(b"\xff\x00"))]
    writers.write_files(spark.createDataFrame(files, schema), str(tmp_path))
    writers.write_files(spark.createDataFrame([("in/a.pdf", bytearray(b"two"))], schema), f"file://{tmp_path}")
    found = {str(p.relative_to(tmp_path)): p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()}
    assert found == {"in/a.pdf": b"two", "b.pdf": b"", "in/deep/c.txt": b"\xff\x00"}
