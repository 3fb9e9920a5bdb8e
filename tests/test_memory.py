"""Steps whose tasks would have to hold more, the larger the tables are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roastery.operators import quality, revenue, series, star

STORE = "store_key bigint, open_date string, close_date string"
FACT = "store_key bigint, date_key int, quantity_sold int"


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_store_days_are_dealt_to_many_tasks(spark):
    stores = spark.createDataFrame([(n, "2020-01-01", "2020-12-31") for n in range(50)], STORE)
    assert star.date_spine(stores).select(F.spark_partition_id()).distinct().count() > 1


def test_dense_series_neither_joins_nor_sorts_days(spark, capsys):
    stores = spark.createDataFrame([(1, "2020-01-01", "2020-01-02"), (1, "2020-01-02", "2020-01-03"), (None, "2020-01-01", "2020-01-01")], STORE)
    lines = spark.createDataFrame([(1, 20200102, 2), (1, 20200102, None), (1, 20200104, 5), (None, 20200101, 7), (1, 20209999, 1)], FACT)
    dense = series.dense_daily_series(lines, star.date_spine(stores))
    day = dt.date(2020, 1, 1)
    found = {(r.store_key, (r.date - day).days, r.quantity, r.line_count) for r in dense.collect()}
    assert found == {(1, 0, 0, 0), (1, 1, 2, 2), (1, 2, 0, 0), (None, 0, 0, 0)}
    assert "Join" not in plan_of(dense, capsys)


def test_dense_series_is_summed_by_more_tasks_when_it_has_more_days(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_OF_TASK", 20)
    stores = spark.createDataFrame([(n, "2020-01-01", "2020-12-31") for n in range(5)], STORE)
    dense = series.dense_daily_series(spark.createDataFrame([(1, 20200102, 2)], FACT), star.date_spine(stores))
    in_task = [r["count"] for r in dense.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 5 * 366 and max(in_task) < 60


def test_full_months_are_found_without_listing_days(spark, capsys):
    stores = spark.createDataFrame(
        [(1, "2020-01-15", "2020-02-20"), (1, "2020-02-10", "2020-03-31"), (1, "2020-02-12", "2020-02-13"), (2, "2020-05-01", "2020-05-30"),
         (3, "2020-04-01", "2020-04-10"), (3, "2020-04-11", "2020-05-01"), (4, "2020-02-01", "2020-01-01"), (5, None, None)], STORE,
    )
    months = revenue.full_months(stores)
    assert {(r.store_key, r.month.month) for r in months.collect()} == {(1, 2), (1, 3), (3, 4)}
    assert "INTERVAL '1' DAY" not in plan_of(months, capsys)


def test_repeated_rows_are_not_counted_in_memory(spark, capsys):
    lines = spark.createDataFrame([(1, 20200101, None)] * 3 + [(1, 20200101, 2)] * 2 + [(2, 20200101, 2)], FACT)
    copies = quality.repeated_rows(lines)
    assert sorted((r.store_key, r.quantity_sold or 0) for r in copies.collect()) == [(1, 0), (1, 0), (1, 2)]
    assert "HashAggregate" not in plan_of(copies, capsys)
