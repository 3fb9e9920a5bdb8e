"""The metric model: named dimensions and measures evaluated at any grain.

A caller names dimensions and measures; :meth:`MetricModel.query` joins only the
dimension tables those names need, filters, and aggregates in one ``groupBy().agg()``.
Measures are sums and counts, so Spark aggregates partially on each task before the
shuffle on the grouping keys; composite measures (profit) are arithmetic on the sums.

Previous-day measures are built from other measures. The rows are summed by day first, each day
looks back at the one before, and the days are then summed to the grain asked for, where the
previous-day value is that of the last date (see :meth:`MetricModel.daily`). The other measures are
the same sums over days as over rows, so all are answered together.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.functions.money import display
from roastery.operators.star import customer_lookup, metric_rows


@dataclass(frozen=True)
class Dimension:
    name: str
    source: str  # "fact", "product", "store", "customer" or "date"
    expr: Callable[[], Column]
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Format:
    """How a measure is shown; see :func:`roastery.functions.money.display`."""

    places: int = 2
    compact: bool = True
    currency: str = "$"


@dataclass(frozen=True)
class Measure:
    name: str
    expr: Callable[[], Column]
    synonyms: tuple[str, ...] = ()
    fmt: Format = Format()
    looks_back: bool = False

    def shown(self) -> Column:
        """The computed measure as text in its own format."""
        return display(self.name, self.fmt.places, self.fmt.compact, self.fmt.currency)


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


DIMENSIONS = [
    Dimension("customer_location", "customer", _c("customer_city")),
    Dimension("customer_loyalty_segment", "customer", _c("customer_loyalty_segment")),
    Dimension("customer_channel_preference", "customer", _c("customer_channel_preference")),
    Dimension("product_name", "product", _c("product_name")),
    Dimension("product_category", "product", _c("product_category")),
    Dimension("product_subcategory", "product", _c("product_subcategory")),
    Dimension("store_name", "store", _c("store_name")),
    Dimension("store_type", "store", _c("store_type")),
    Dimension("store_city", "store", _c("city")),
    Dimension("store_online", "store", _c("is_online"), ("online sales", "channel")),
    Dimension("store_latitude", "store", _c("latitude")),
    Dimension("store_longitude", "store", _c("longitude")),
    Dimension("store_key", "fact", _c("store_key")),
    Dimension("date", "date", lambda: D.date_from_key("date_key")),
    Dimension("day_of_week", "date", lambda: D.iso_weekday(D.date_from_key("date_key"))),
    Dimension("date_day", "date", lambda: F.dayofmonth(D.date_from_key("date_key")).cast("int")),
    Dimension("date_month", "date", lambda: F.month(D.date_from_key("date_key")).cast("int")),
    Dimension("date_year", "date", lambda: F.year(D.date_from_key("date_key")).cast("int")),
    Dimension("date_season", "date", lambda: D.season(D.date_from_key("date_key"))),
    Dimension("fiscal_year", "date", lambda: D.fiscal_year(D.date_from_key("date_key"))),
]


def _sum_of(column: str) -> Callable[[], Column]:
    return lambda: F.sum(column)


def _previous_day() -> Column:
    """The value of the day before the group's last date, even when it is null."""
    return F.max_by(F.struct(F.col(PREVIOUS_DAY).alias("v")), D.date_from_key("date_key"))["v"]


#: Row columns that measures sum; a row counts as one order.
SUMMED = ["orders", "quantity_sold", "gross_revenue_usd", "net_revenue_usd", "cost_of_goods_usd", "vat_usd"]
PREVIOUS_DAY = "gross_revenue_usd_previous_day"

MEASURES = [
    Measure("total_orders", lambda: F.coalesce(F.sum("orders"), F.lit(0)), ("orders", "number of orders"), Format(0, True, "")),
    Measure("total_quantity_sold", _sum_of("quantity_sold"), ("quantity", "units sold"), Format(0, False, "")),
    Measure("total_gross_revenue_usd", _sum_of("gross_revenue_usd"), ("gross revenue", "revenue", "sales")),
    Measure("total_net_revenue_usd", _sum_of("net_revenue_usd"), ("net revenue", "revenue after tax")),
    Measure("total_cost_of_goods_usd", _sum_of("cost_of_goods_usd"), ("cost", "cogs")),
    Measure("total_vat_usd", _sum_of("vat_usd"), ("vat", "tax")),
    Measure(
        "total_profit_usd",
        lambda: F.sum("gross_revenue_usd") - F.sum("cost_of_goods_usd") - F.sum("vat_usd"),
        ("profit", "margin"),
    ),
    Measure("total_gross_revenue_usd_previous_day", _previous_day, ("previous day sales",), looks_back=True),
    Measure(
        "total_gross_revenue_usd_previous_day_diff",
        lambda: F.sum("gross_revenue_usd") - _previous_day(),
        ("difference to previous day",),
        looks_back=True,
    ),
]


class MetricModel:
    """Sales metrics over the star schema (fact, product, store; customer and date derived)."""

    def __init__(self, fact: DataFrame, product: DataFrame, store: DataFrame):
        self.fact = fact
        self.product = product
        self.store = store
        self.dimensions = {d.name: d for d in DIMENSIONS}
        self.measures = {m.name: m for m in MEASURES}
        for m in MEASURES:
            for s in m.synonyms:
                self.measures.setdefault(s, m)

    def resolve_measure(self, name: str) -> Measure:
        return self.measures[name]

    def rows(self, dims: Sequence[str] = ()) -> DataFrame:
        """Metric rows: gold lines with the attributes that ``dims`` need."""
        sources = {self.dimensions[d].source for d in dims}
        rows = metric_rows(self.fact, self.product, self.store)
        if "customer" in sources:
            rows = customer_lookup(rows, self.store)
        return rows

    def query(
        self,
        dims: Sequence[str],
        measures: Sequence[str],
        where: Column | None = None,
        rows: DataFrame | None = None,
        dates: tuple[datetime.date, datetime.date] | None = None,
    ) -> DataFrame:
        """Evaluate ``measures`` grouped by ``dims``.

        ``where`` filters metric rows first. ``dates`` (first and last) limits the result to these
        days, but only after looking back, so that the first of them still sees the day before.
        """
        found = [self.resolve_measure(m) for m in measures]
        keys = {d: self.dimensions[d].expr() for d in dims}
        if any(m.looks_back for m in found):
            own = [d for d in dims if self.dimensions[d].source != "date"]
            df = self.daily(own, where, rows, dates)
            keys |= {d: F.col(d) for d in own}
        else:
            df = self._filtered(dims, where, rows, dates)
        return df.groupBy(*[key.alias(d) for d, key in keys.items()]).agg(*[m.expr().alias(m.name) for m in found])

    def _filtered(self, dims, where, rows, dates) -> DataFrame:
        df = self.rows(dims) if rows is None else rows
        for condition in (where, D.days_between(*dates) if dates else None):
            df = df if condition is None else df.where(condition)
        return df.withColumn("orders", F.lit(1))

    def daily(
        self,
        dims: Sequence[str],
        where: Column | None = None,
        rows: DataFrame | None = None,
        dates: tuple[datetime.date, datetime.date] | None = None,
    ) -> DataFrame:
        """One row per day and ``dims`` (none of them of the date), from which any measure can be
        computed at a coarser grain: ``date_key``, the sums that measures are built from, and the
        gross revenue of the calendar day before, null if that day has no rows."""
        wider = (dates[0] - datetime.timedelta(days=1), dates[1]) if dates else None
        df = self._filtered(dims, where, rows, wider)
        days = df.groupBy(*[self.dimensions[d].expr().alias(d) for d in dims], "date_key").agg(*[F.sum(c).alias(c) for c in SUMMED])
        days = _with_previous_day(days.withColumn("date", D.date_from_key("date_key")), dims, "gross_revenue_usd").drop("date")
        return days.where(D.days_between(*dates)) if dates else days

    def previous_day(
        self,
        dims: Sequence[str] = (),
        measure: str = "total_gross_revenue_usd",
        where: Column | None = None,
    ) -> DataFrame:
        """Daily ``measure`` per ``dims`` with its value on exactly the previous calendar day.

        A range frame over the day number looks back one calendar day, so a day without
        rows leaves the next day's previous value null (``lag`` would bridge the gap).
        The window is partitioned by the non-date dimensions only; with none, the days are
        joined to their previous day instead.
        """
        name = self.resolve_measure(measure).name
        daily = self.query([*dims, "date"], [name], where)
        return _with_previous_day(daily, dims, name)

    def semiadditive_last(
        self,
        dims: Sequence[str],
        grain: dict[str, Callable[[Column], Column]],
        measure: str = "total_gross_revenue_usd",
    ) -> DataFrame:
        """Previous-day measure at a grain coarser than a day.

        The additive measure is summed over the days of each group; the previous-day value
        is taken at the group's last date with rows (even when it is null), not summed.
        """
        name = self.resolve_measure(measure).name
        prev = f"{name}_previous_day"
        daily = self.previous_day(dims, name)
        grain_cols = {k: fn(F.col("date")) for k, fn in grain.items()}
        out = daily.withColumns(grain_cols).groupBy(*dims, *grain_cols).agg(
            F.sum(name).alias(name),
            F.max_by(F.struct(F.col(prev).alias("v")), F.col("date"))["v"].alias(prev),
        )
        return out.withColumn(f"{prev}_diff", F.col(name) - F.col(prev))


def _with_previous_day(daily: DataFrame, dims: Sequence[str], name: str) -> DataFrame:
    if not dims:
        # Chain-wide: join each day to the day before instead of a window without a
        # partition key, so no step gathers all days into one task.
        before = daily.select(F.date_add("date", 1).alias("date"), F.col(name).alias(f"{name}_previous_day"))
        return daily.join(before, "date", "left")
    w = Window.partitionBy(*dims).orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    # Rows without a date have no day before; the frame would give them their own total.
    return daily.withColumn(f"{name}_previous_day", F.when(F.col("date").isNotNull(), F.sum(name).over(w)))
