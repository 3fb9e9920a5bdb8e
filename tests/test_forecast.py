"""Calendar effects and forecasts on series whose effects are known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastery.operators import forecast
from roastery.plans import series as jobs

WEEKDAY = [0.8, 0.9, 1.0, 1.0, 1.1, 1.2, 1.0]


def _series(spark, weekday, growth, disruption, holiday, last="2024-06-30"):
    """Three stores that open years apart, their quantities the product of the given effects."""
    opened = spark.createDataFrame([(1, "2015-01-01", 90_000.0), (2, "2018-07-01", 5_000.0), (3, "2021-02-01", 400_000.0)], "store_key long, o string, size double")
    days = opened.selectExpr("store_key", "size", f"explode(sequence(date(o), date'{last}')) AS date")
    months = (F.year("date") - 2015) * 12 + F.month("date") - 1
    day = F.col("date")
    value = (
        F.col("size")
        * F.element_at(F.array(*map(F.lit, weekday)), F.weekday("date") + 1)
        * F.pow(F.lit(growth), months)
        * F.when(day.between("2020-03-01", "2022-12-31"), disruption).otherwise(1.0)
        * F.when((F.month("date") == 12) & (F.dayofmonth("date") == 25), holiday).otherwise(1.0)
    )
    return days.select("store_key", "date", F.round(value).cast("long").alias("quantity"))


@pytest.fixture(scope="module")
def holidays(spark):
    days = [(dt.date(y, 12, 25), "Christmas Day") for y in range(2015, 2025)]
    return spark.createDataFrame([*days, days[0], (None, None)], "holiday_date date, holiday_name string")


def test_fit_returns_the_effects_a_series_was_built_with(spark, holidays):
    made = _series(spark, WEEKDAY, 1.01, 0.5, 0.3)
    odd = spark.createDataFrame([(1, None, 5), (9, dt.date(2020, 1, 1), 0), (1, dt.date(2020, 1, 1), None)], "store_key long, date date, quantity long")
    got = {(r.factor, r.level): r for r in forecast.fit_factors(made.unionByName(odd), holidays).collect()}
    want = {("weekday", str(n + 1)): w for n, w in enumerate(WEEKDAY)}
    want |= {("season", s): 1.0 for s in forecast.SEASONS}
    want |= {("growth", "per_month"): 1.01, ("disruption", "event_window"): 0.5, ("holiday", "holiday"): 0.3}
    assert got.keys() == want.keys()
    for level, value in want.items():
        assert got[level].multiplier == pytest.approx(value, rel=0.001), level
    assert got["growth", "per_month"].observations == made.count()
    assert forecast.fit_factors(made.limit(0), holidays).count() == 0


def test_forecast_continues_a_series_with_known_effects(spark, holidays):
    made = _series(spark, WEEKDAY, 1.01, 0.5, 0.3, last="2024-07-28")
    known = made.where("date <= '2024-06-30'")
    # Days after the last sale are empty, not sales of zero.
    empty = made.where("date > '2024-06-30'").withColumn("quantity", F.lit(0).cast("long"))
    ahead = forecast.forecast_daily(known.unionByName(empty), holidays)
    both = ahead.join(made, ["store_key", "date"]).collect()
    assert len(both) == 3 * 28
    assert all(r.forecast_quantity == pytest.approx(r.quantity, rel=0.01) for r in both)
    assert forecast.forecast_daily(known.limit(0), holidays).count() == 0


def test_forecast_is_closer_than_a_plain_mean(spark, sf_dir):
    rows = jobs.volume_forecast_accuracy(spark, sf_dir).collect()
    assert rows and all(r.days == 28 for r in rows)
    assert sum(r.mean_abs_error for r in rows) < sum(r.flat_mean_abs_error for r in rows)
