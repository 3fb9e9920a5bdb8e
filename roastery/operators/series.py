"""Daily store series and what-if adjustments on them.

A daily series has one row per (store_key, date). It is built with one partial
aggregation of the sales lines, so even the hot online store shrinks to one row per
day before any shuffle; everything after that works on the small series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.functions import factors as X
from roastery.operators.joins import join_dimension

#: Sales lines and store days that one task sums up, in some 170 MB of memory.
ROWS_OF_TASK = 2_500_000


def daily_series(fact: DataFrame, value: str = "quantity_sold", out: str = "quantity") -> DataFrame:
    """One row per (store_key, date) with lines: ``out`` = sum of ``value`` (repeats counted)."""
    return fact.groupBy("store_key", D.date_from_key("date_key").alias("date")).agg(
        F.sum(value).cast("bigint").alias(out)
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates (a date listed twice, or with a null name, counts once)."""
    return holidays.select(F.col("holiday_date").alias("date")).where(F.col("date").isNotNull()).distinct()


def with_holiday_flag(series: DataFrame, holidays: DataFrame, date: str = "date") -> DataFrame:
    """Add ``is_holiday``; joins a broadcast of distinct holiday dates, never multiplying rows."""
    h = holiday_dates(holidays).withColumnRenamed("date", "_hday").withColumn("_hflag", F.lit(True))
    return (
        series.join(h, F.col(date) == F.col("_hday"), "left")
        .withColumn("is_holiday", F.coalesce(F.col("_hflag"), F.lit(False)))
        .drop("_hday", "_hflag")
    )


def store_profile(store: DataFrame) -> DataFrame:
    """One row per store_key: all its active ranges as an array and its opening date.

    ``ranges`` holds (start_date, end_date) for every distinct store row (missing bounds
    are null, meaning open); ``opening`` is the earliest valid opening date.
    """
    return store.groupBy("store_key").agg(
        F.collect_set(
            F.struct(D.parse_iso_date("open_date").alias("start_date"), D.parse_iso_date("close_date").alias("end_date"))
        ).alias("ranges"),
        F.min(D.parse_iso_date("open_date")).alias("opening"),
    )


def admitted(ranges: Column, date: Column) -> Column:
    """True when at least one range admits ``date`` (inclusive bounds, null bound open)."""
    return F.exists(
        ranges,
        lambda r: (r["start_date"].isNull() | (date >= r["start_date"]))
        & (r["end_date"].isNull() | (date <= r["end_date"])),
    )


def within_active_range(df: DataFrame, store: DataFrame, date: Column) -> DataFrame:
    """Rows whose date one of their store's ranges admits; unknown stores are dropped.

    The per-store profile has one row per store, so the join never multiplies rows and
    is broadcast when the store table is small.
    """
    prof = store_profile(store).select("store_key", F.col("ranges").alias("_ranges"))
    return join_dimension(df, prof, "store_key").where(admitted(F.col("_ranges"), date)).drop("_ranges")


def add_calendar_features(
    series: DataFrame,
    start: str = "2010-01-01",
    event_start: str = "2020-03-01",
    event_end: str = "2022-12-31",
) -> DataFrame:
    """Calendar fields, months since a global start and progress through an event."""
    d = F.col("date")
    start_year, start_month = int(start[:4]), int(start[5:7])
    ev = X.event_progress(d, event_start, event_end)
    return series.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "day": F.dayofmonth(d).cast("int"),
            "day_of_week": D.iso_weekday(d),
            "is_weekend": D.is_weekend(d),
            "season": D.season(d),
            "months_since_start": D.months_since(start_year, start_month, d),
            "days_since_event": ev["days_since_event"],
            "event_progress": ev["event_progress"],
        }
    )


#: Parameters of :func:`adjust_series`; a parameter table may override any per store.
DEFAULT_PARAMS = {
    "monthly_growth_pct": 0.2,
    "growth_start": "2010-01-01",
    "shock_start": "2020-03-01",
    "shock_depth": 0.8,
    "shock_sigma": 100.0,
    "shock_rate": 0.003,
    "recovery_start": "2023-06-01",
    "ramp_months": 6,
    "noise_stddev": 0.05,
    "noise_seed": 1,
    "weekday_weights": X.WEEKDAY_WEIGHTS,
    "season_weights": X.SEASON_WEIGHTS,
}


def _param(value) -> Column:
    """A default as a column: text is a date, weights are an array (Monday first) or a map by season."""
    if isinstance(value, dict):
        return F.create_map(*[F.lit(x) for pair in value.items() for x in pair])
    if isinstance(value, tuple):
        return F.array(*map(F.lit, value))
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def parameter_row(params: dict) -> Column:
    """A struct of :func:`adjust_series` parameters; season weights are given from winter to autumn."""
    seasons = dict(zip(X.SEASON_WEIGHTS, params["season_weights"], strict=True))
    return F.struct(*[_param(value).alias(name) for name, value in (params | {"season_weights": seasons}).items()])


def adjust_series(
    series: DataFrame,
    store: DataFrame,
    holidays: DataFrame,
    params: DataFrame | None = None,
    volume_scale: float = 1.0,
    factor_names: Sequence[str] = (
        "holiday_factor", "day_of_week_factor", "seasonality_factor", "growth_factor",
        "shock_factor", "launch_ramp_factor", "random_factor",
    ),
) -> DataFrame:
    """What-if adjustment of each store's daily series with per-store parameters.

    Drops days outside the store's active ranges, then multiplies holiday, weekday,
    season, growth, shock, launch-ramp and noise factors into ``total_factor`` and
    ``adjusted_quantity`` = quantity x total x scale truncated toward zero. ``params``
    (store_key plus any :data:`DEFAULT_PARAMS` column) overrides defaults per store through
    one broadcast join, so every store runs in the same plan.
    """
    d = F.col("date")
    prof = store_profile(store)
    if params is not None:
        prof = prof.join(params, "store_key", "left")
    for name, value in DEFAULT_PARAMS.items():
        given = [F.col(name)] if name in prof.columns else []
        prof = prof.withColumn(name, F.coalesce(*given, _param(value)))
    rows = join_dimension(series, prof, "store_key").where(admitted(F.col("ranges"), d))
    rows = with_holiday_flag(rows, holidays)
    months_growth = D.months_between_months(F.col("growth_start"), d)
    t = F.datediff(d, F.col("shock_start")).cast("double")
    r = F.greatest(F.datediff(d, F.col("recovery_start")), F.lit(0))
    shock = F.lit(1.0) - F.col("shock_depth") * F.exp(-(t * t) / (2.0 * F.col("shock_sigma") * F.col("shock_sigma"))) + F.col(
        "shock_depth"
    ) * (F.lit(1.0) - F.exp(-F.col("shock_rate") * r))
    m_open = D.months_between_months(F.col("opening"), d)
    noise = X.clamp(
        F.lit(1.0) + F.col("noise_stddev") * X.keyed_normal(F.col("noise_seed"), "store_key", "date"), 0.1, 2.0
    )
    factors = {
        "holiday_factor": X.holiday_factor("is_holiday"),
        "day_of_week_factor": F.try_element_at("weekday_weights", D.iso_weekday(d)),
        "seasonality_factor": F.try_element_at("season_weights", D.season(d)),
        "growth_factor": F.when(months_growth.isNull() | (months_growth < 0), F.lit(1.0)).otherwise(
            F.pow(F.lit(1.0) + F.col("monthly_growth_pct") / 100.0, months_growth)
        ),
        "shock_factor": F.when(t < 0, F.lit(1.0)).otherwise(X.clamp(shock, 0.1, 1.2)),
        "launch_ramp_factor": F.when(F.col("ramp_months") <= 0, F.lit(1.0))
        .when(m_open.isNull() | (m_open < 0), F.lit(1.0))
        .otherwise(F.least((m_open + 1) / F.col("ramp_months").cast("double"), F.lit(1.0))),
        "random_factor": noise,
    }
    rows = rows.withColumns({n: factors[n] for n in factor_names})
    total = X.combine(list(factor_names))
    return rows.withColumns(
        {"total_factor": total, "adjusted_quantity": X.truncated_volume("quantity", total, volume_scale)}
    )


def dense_daily_series(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """Quantity and line count per store day of ``spine``, zero on days without lines.

    A day that the spine has twice counts once; lines on days outside every range have no spine
    day and are not counted. Lines and spine days are summed together, without a join to sort them for,
    by as many tasks as their number needs: Spark itself would give a task the more days, the more there are.
    """
    lines = fact.where(F.col("store_key").isNotNull()).select(
        "store_key", D.date_from_key("date_key").alias("date"), F.col("quantity_sold").alias("_q"), F.lit(1).alias("_n"), F.lit(False).alias("_open")
    )
    days = spine.select("store_key", "date", F.lit(0).alias("_q"), F.lit(0).alias("_n"), F.lit(True).alias("_open"))
    rows = lines.unionByName(days)
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_OF_TASK))
    sums = rows.repartition(tasks, "store_key", "date").groupBy("store_key", "date").agg(
        F.sum("_q").cast("bigint").alias("quantity"), F.sum("_n").alias("line_count"), F.bool_or("_open").alias("_open")
    )
    return sums.where("_open").select("store_key", "date", "quantity", "line_count")


def weekday_profile(series: DataFrame) -> DataFrame:
    """Mean daily quantity per store and ISO weekday, and its ratio to the store's mean."""
    per_day = series.groupBy("store_key", D.iso_weekday("date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("quantity").alias("mean_quantity")
    )
    overall = series.groupBy("store_key").agg(F.avg("quantity").alias("_store_mean"))
    return per_day.join(overall, "store_key").select(
        "store_key",
        "day_of_week",
        "days",
        "mean_quantity",
        F.when(F.col("_store_mean") != 0, F.col("mean_quantity") / F.col("_store_mean")).alias("weekday_index"),
    )
