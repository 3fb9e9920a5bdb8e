"""Calendar effects fitted to daily store series, and forecasts made with them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.operators.series import with_holiday_flag
from roastery.session import ensure_checkpoint_dir

SEASONS = ("winter", "spring", "summer", "autumn")
#: The effects fitted together: (factor, level). The first weekday and season are what others compare with.
EFFECTS = [
    *(("weekday", str(n)) for n in range(2, 8)),
    *(("season", s) for s in SEASONS[1:]),
    ("growth", "per_month"),
    ("disruption", "event_window"),
    ("holiday", "holiday"),
]
MAX_STEPS = 30


def _store_sums(coefficients: np.ndarray):
    """Gradient and curvature that one store adds, at its own best level."""

    def of_store(cells: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(cells["x"].to_numpy())
        logs = x @ coefficients
        expected = cells["days"].to_numpy() * np.exp(logs - logs.max())
        share = expected / expected.sum()
        sold = cells["sold"].to_numpy(float)
        mean = share @ x
        spread = (x * share[:, None]).T @ x - np.outer(mean, mean)
        return pd.DataFrame({"sums": [np.concatenate((sold @ x - sold.sum() * mean, sold.sum() * spread.ravel()))]})

    return of_store


def fit_factors(
    series: DataFrame, holidays: DataFrame, event_start: str = "2020-03-01", event_end: str = "2022-12-31"
) -> DataFrame:
    """Weekday, season, monthly growth, disruption and holiday multipliers of daily quantities.

    All effects are fitted together, each store with a level of its own (Poisson regression), so none
    takes up what another causes, and days without sales count as they are. Days are first summed to
    one row per store, month, weekday and kind of day, which the calendar bounds; each Newton step
    then sums a small matrix over the stores.

    Returns ``factor``, ``level``, ``multiplier`` and ``observations`` (store days) for each level
    that occurs. Weekday and season multipliers average 1. Null dates and quantities are left out,
    and so are stores that never sold; without any sale there are no rows.
    """
    ensure_checkpoint_dir(series.sparkSession)
    d = F.col("date")
    known = with_holiday_flag(series.where(d.isNotNull() & F.col("quantity").isNotNull()), holidays)
    months = D.months_since(2010, 1, "date")
    disrupted = d.between(F.lit(event_start).cast("date"), F.lit(event_end).cast("date"))
    cells = (
        known.groupBy(
            "store_key", D.iso_weekday("date").alias("weekday"), D.season("date").alias("season"),
            months.alias("month"), disrupted.alias("disrupted"), "is_holiday",
        )
        .agg(F.sum("quantity").alias("sold"), F.count(F.lit(1)).alias("days"))
        .withColumn("total", F.sum("sold").over(Window.partitionBy("store_key")))
        .where("total > 0")
        .checkpoint()
    )
    features = [F.col("weekday") == n for n in range(2, 8)] + [F.col("season") == s for s in SEASONS[1:]]
    features += [F.col("month") / 12, F.col("disrupted"), F.col("is_holiday")]
    stores = cells.select("store_key", "sold", "days", F.array(*[f.cast("double") for f in features]).alias("x")).groupBy("store_key")
    n = len(EFFECTS)
    found = np.zeros(n)
    for _ in range(MAX_STEPS):
        parts = stores.applyInPandas(_store_sums(found), "sums array<double>")
        sums = parts.agg(*[F.sum(F.col("sums")[i]) for i in range(n + n * n)]).first()
        if sums[0] is None:
            break
        step = np.linalg.lstsq(np.reshape(sums[n:], (n, n)), np.array(sums[:n]), rcond=1e-10)[0]
        found += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    effects = dict(zip(EFFECTS, found.tolist(), strict=True)) | {("weekday", "1"): 0.0, ("season", SEASONS[0]): 0.0}
    effects["growth", "per_month"] /= 12
    rows = [(factor, level, float(np.exp(value))) for (factor, level), value in effects.items()]
    fitted = series.sparkSession.createDataFrame(rows, "factor string, level string, multiplier double")

    def of(factor: str, level: Column) -> Column:
        return F.struct(F.lit(factor).alias("factor"), level.alias("level"))

    levels = F.array(
        of("weekday", F.col("weekday").cast("string")),
        of("season", F.col("season")),
        of("growth", F.lit("per_month")),
        of("disruption", F.when(F.col("disrupted"), "event_window")),
        of("holiday", F.when(F.col("is_holiday"), "holiday")),
    )
    seen = cells.select("days", F.inline(levels)).groupBy("factor", "level").agg(F.sum("days").alias("observations"))
    mean = F.when(F.col("factor").isin("weekday", "season"), F.avg("multiplier").over(Window.partitionBy("factor")))
    return seen.join(F.broadcast(fitted), ["factor", "level"]).select(
        "factor", "level", (F.col("multiplier") / F.coalesce(mean, F.lit(1.0))).alias("multiplier"), "observations"
    )


def last_sale(dense: DataFrame) -> dt.date | None:
    """The last day on which any store sold something; the series may run on with empty days."""
    return dense.where("quantity > 0").agg(F.max("date")).first()[0]


def forecast_daily(
    dense: DataFrame, holidays: DataFrame, horizon_days: int = 28, baseline_days: int = 182, end: dt.date | None = None
) -> DataFrame:
    """Daily quantity of each store for ``horizon_days`` after ``end`` (by default the last sale).

    The calendar effects are those of the whole chain (:func:`fit_factors`), as single stores sell too
    little to show them. A store's own level is what it sold in its last ``baseline_days`` days over
    the effects of those days. Stores closed by ``end`` have no forecast.
    """
    end = end or last_sale(dense)
    history = dense.where(F.col("date") <= F.lit(end).cast("date"))
    effect = {(r.factor, r.level): r.multiplier for r in fit_factors(history, holidays).collect()}  # at most 14 rows

    def by_level(factor: str, level: Column) -> Column:
        chosen = F.lit(1.0)
        for (name, value), multiplier in effect.items():
            if name == factor:
                chosen = F.when(level == value, F.lit(multiplier)).otherwise(chosen)
        return chosen

    def with_effects(days: DataFrame) -> DataFrame:
        months = D.months_between_months(F.lit(end).cast("date"), F.col("date"))
        return with_holiday_flag(days, holidays).withColumns({
            "weekday_index": by_level("weekday", D.iso_weekday("date").cast("string")),
            "season_ratio": by_level("season", D.season("date")),
            "holiday_ratio": F.when(F.col("is_holiday"), effect.get(("holiday", "holiday"), 1.0)).otherwise(1.0),
            "growth_ratio": F.pow(F.lit(effect.get(("growth", "per_month"), 1.0)), months),
        })

    combined = F.col("weekday_index") * F.col("season_ratio") * F.col("holiday_ratio") * F.col("growth_ratio")
    recent = history.where(F.col("date") > F.date_sub(F.lit(end).cast("date"), baseline_days))
    level = with_effects(recent).groupBy("store_key").agg(
        (F.sum("quantity") / F.sum(combined)).alias("baseline_quantity"), F.max("date").alias("last_day")
    )
    ahead = F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days), F.expr("INTERVAL 1 DAY"))
    future = level.where(F.col("last_day") == F.lit(end).cast("date")).select(
        "store_key", "baseline_quantity", F.explode(ahead).alias("date")
    )
    return with_effects(future).select(
        "store_key", "date", (F.col("baseline_quantity") * combined).alias("forecast_quantity"), "baseline_quantity",
        "weekday_index", "season_ratio", "holiday_ratio", "growth_ratio", "is_holiday",
    )


def forecast_backtest(
    dense: DataFrame, holidays: DataFrame, horizon_days: int = 28, baseline_days: int = 182, flat_days: int = 56
) -> DataFrame:
    """How far :func:`forecast_daily` is off on the last ``horizon_days`` days, made from the days before.

    Per store: the days compared, the mean absolute error, that of the store's plain mean over the
    ``flat_days`` days before, and the mean actual and forecast quantities.
    """
    last = last_sale(dense)
    cut = last and last - dt.timedelta(days=horizon_days)
    day, until = F.col("date"), F.lit(cut).cast("date")
    made = forecast_daily(dense.where(day <= until), holidays, horizon_days, baseline_days, cut)
    flat = dense.where((day <= until) & (day > F.date_sub(until, flat_days))).groupBy("store_key").agg(F.avg("quantity").alias("flat"))
    actual = dense.where(day > until).select("store_key", "date", F.col("quantity").alias("actual"))
    return made.join(actual, ["store_key", "date"]).join(flat, "store_key").groupBy("store_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("forecast_quantity") - F.col("actual"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mean_abs_error"),
        F.avg("actual").alias("mean_actual"),
        F.avg("forecast_quantity").alias("mean_forecast"),
    )
