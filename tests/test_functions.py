"""Hand-worked cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.functions import factors as X
from roastery.functions.money import compact_usd
from roastery.operators import star


def one(spark, expr, **cols):
    """Evaluate ``expr`` on a one-row frame built from ``cols``."""
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], names)
    return df.select(expr.alias("v")).first()["v"]


def test_line_financials(spark):
    df = spark.createDataFrame(
        [(4.50, 2, 0.08625, 1.10)], "list_price_usd double, quantity_sold int, tax_rate double, cost_of_goods_usd double"
    )
    r = star.line_financials(df).first()
    assert r.gross_revenue_usd == pytest.approx(9.00)
    assert r.net_revenue_usd == pytest.approx(8.285386, abs=1e-6)
    assert r.vat_usd == pytest.approx(0.77625)
    assert r.cost_of_goods_usd == pytest.approx(2.20)
    assert r.gross_revenue_usd - r.cost_of_goods_usd - r.vat_usd == pytest.approx(6.02375)


def test_line_financials_null_tax_propagates(spark):
    df = spark.createDataFrame(
        [(4.50, 2, None, None)], "list_price_usd double, quantity_sold int, tax_rate double, cost_of_goods_usd double"
    )
    r = star.line_financials(df).first()
    assert r.gross_revenue_usd == pytest.approx(9.0)
    assert r.net_revenue_usd is None and r.vat_usd is None and r.cost_of_goods_usd is None


@pytest.mark.parametrize(
    "key,expected",
    [(20210101, dt.date(2021, 1, 1)), (20240229, dt.date(2024, 2, 29)), (20230229, None), (20231301, None), (0, None)],
)
def test_date_from_key(spark, key, expected):
    assert one(spark, D.date_from_key("k"), k=key) == expected


def test_date_attributes_new_year_2021(spark):
    attrs = D.calendar_attributes(F.col("d"))
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    r = df.select(*[c.alias(n) for n, c in attrs.items()]).first()
    assert (r.date_key, r.calendar_week, r.day_of_week, r.day_name, r.is_weekend, r.season) == (
        20210101, 53, 5, "Fri", False, "winter",
    )


@pytest.mark.parametrize("d,fy", [(dt.date(2023, 5, 31), 2023), (dt.date(2023, 6, 1), 2024), (dt.date(2023, 12, 31), 2024)])
def test_fiscal_year(spark, d, fy):
    assert one(spark, D.fiscal_year("d"), d=d) == fy


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-07", dt.date(2024, 3, 7)),
        ("07/03/2024", dt.date(2024, 3, 7)),
        ("March 7, 2024", dt.date(2024, 3, 7)),
        ("march 17, 2024", dt.date(2024, 3, 17)),
        ("2024-02-30", None),
        ("next Tuesday", None),
        (None, None),
    ],
)
def test_parse_report_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(D.parse_report_date("t").alias("v")).first()["v"] == expected


def test_growth_factor_one_percent_twelve_months(spark):
    v = one(spark, X.growth_factor(F.col("d"), 1.0, "2010-01-01"), d=dt.date(2011, 1, 15))
    assert v == pytest.approx(1.126825, abs=1e-6)
    assert one(spark, X.growth_factor(F.col("d"), 1.0, "2010-01-01"), d=dt.date(2009, 12, 31)) == 1.0


@pytest.mark.parametrize("d,v", [(dt.date(2020, 2, 29), 1.0), (dt.date(2020, 3, 1), 0.2), (dt.date(2020, 6, 9), 0.514775)])
def test_shock_factor(spark, d, v):
    assert one(spark, X.shock_factor(F.col("d")), d=d) == pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("months,v", [(0, 1 / 6), (2, 0.5), (5, 1.0), (9, 1.0), (-1, 1.0)])
def test_ramp_factor(spark, months, v):
    opening = dt.date(2020, 5, 20)
    y, m = divmod(opening.month - 1 + months, 12)
    d = dt.date(opening.year + y, m + 1, 10)
    assert one(spark, X.ramp_factor(F.col("d"), F.col("o"), 6), d=d, o=opening) == pytest.approx(v)


def test_ramp_factor_without_opening(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), None)], "d date, o date")
    assert df.select(X.ramp_factor("d", "o", 6).alias("v")).first()["v"] == 1.0


def test_combine_and_truncate(spark):
    df = spark.createDataFrame([(1, 1.0, None), (3, 1.0, None)], "base int, a double, b double")
    out = df.select(X.truncated_volume("base", X.combine(["a", "b"]), 0.9).alias("v")).collect()
    assert [r.v for r in out] == [0, 2]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,), (-1.0,)], "x double")
    assert [r.v for r in df.select(X.clamp(F.col("x"), 0.1, 1.2).alias("v")).collect()] == [None, 1.2, 0.1]


def _u(seed, *ids):
    text = "|".join(["\\N" if v is None else str(v) for v in ids] + [str(seed)])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


@pytest.mark.parametrize(
    "value,text",
    [(1234567.891, "$1.23M"), (-950.0, "-$950.00"), (999.999, "$1000.00"), (2.5e9, "$2.50B"), (1500.0, "$1.50K"), (None, None)],
)
def test_compact_usd(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(compact_usd("v").alias("s")).first()["s"] == text


def test_expand_by_count(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, -1), (4, None)], "id int, n int")
    out = star.expand_by_count(df, "n").collect()
    assert sorted((r.id, r.unit_index) for r in out) == [(1, 1), (1, 2), (1, 3)]


def test_customer_dimension_segments(spark):
    # Made-up store rows for the test: one online store and one street store.
    stores = spark.createDataFrame(
        [(1, True, "Online"), (2, False, "Springfield"), (2, False, "Shelbyville")],
        "store_key bigint, is_online boolean, city string",
    )
    cust = star.customer_dimension(stores)
    counts = {(r.loyalty_segment): r["count"] for r in cust.where("customer_key < 200000").groupBy("loyalty_segment").count().collect()}
    assert counts == {"Loyalist": 80, "Regular": 420, "Occasional": 1500}
    assert cust.where("is_home_barista").count() == 2000 + 150
    street = cust.where("customer_key = 200001").first()
    assert (street.city, street.channel_preference) == ("Shelbyville", "In-store")
    online = cust.where("customer_key = 100001").first()
    assert (online.city, online.channel_preference) == ("Various / Online", "Online")


def test_date_spine_reversed_range_and_open_end(spark):
    stores = spark.createDataFrame(
        [(1, "2026-12-30", None), (2, "2020-01-05", "2020-01-01"), (3, "", None), (1, "2026-12-30", None)],
        "store_key bigint, open_date string, close_date string",
    )
    rows = star.date_spine(stores).collect()
    assert sorted((r.store_key, r.date) for r in rows) == [(1, dt.date(2026, 12, 30)), (1, dt.date(2026, 12, 31))]


def test_patch_first_n_patches_exactly_n(spark):
    df = spark.createDataFrame([(i % 3, 5) for i in range(10)], "k int, q int")
    out = star.patch_first_n(df, [F.col("k")], "q", -1, n=4)
    assert out.where("q = -1").count() == 4
    assert out.count() == 10
    assert sorted(r.k for r in out.where("q = -1").collect()) == [0, 0, 0, 0]
