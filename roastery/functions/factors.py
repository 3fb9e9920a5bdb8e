"""Multiplicative what-if factors for a daily (entity, date, value) series.

Each factor is a column expression, so any number of them fuse into one projection.
Clamps use ``when`` so a null input stays null instead of becoming a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.functions.draws import keyed_normal

#: Default weekday weights, Monday to Sunday.
WEEKDAY_WEIGHTS = (0.95, 1.00, 1.05, 1.05, 1.10, 1.20, 1.10)

#: Default season weights.
SEASON_WEIGHTS = {"winter": 0.95, "spring": 1.00, "summer": 1.10, "autumn": 0.98}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def weekday_factor(date="date", weights: Sequence[float] = WEEKDAY_WEIGHTS) -> Column:
    """Weight of the ISO weekday (Monday first)."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), D.iso_weekday(_col(date)))


def season_factor(date="date", weights: dict[str, float] = SEASON_WEIGHTS) -> Column:
    """Weight of the meteorological season."""
    s = D.season(_col(date))
    out = None
    for name, w in weights.items():
        out = (F.when(s == name, F.lit(float(w))) if out is None else out.when(s == name, F.lit(float(w))))
    return out


def growth_factor(date="date", monthly_growth_pct: float = 0.2, start="2010-01-01") -> Column:
    """(1 + pct/100)^m with m the calendar months from the start's month; 1.0 when m < 0
    or the start is null."""
    m = D.months_between_months(_lit_date(start), _col(date))
    return F.when(m.isNull() | (m < 0), F.lit(1.0)).otherwise(
        F.pow(F.lit(1.0 + monthly_growth_pct / 100.0), m)
    )


def shock_factor(
    date="date",
    start="2020-03-01",
    depth: float = 0.8,
    sigma: float = 100.0,
    rate: float = 0.003,
    recovery_start="2023-06-01",
) -> Column:
    """A sharp drop at ``start`` with a Gaussian recovery and a later exponential return,
    clamped to [0.1, 1.2]; 1.0 before the start."""
    d = _col(date)
    t = F.datediff(d, _lit_date(start)).cast("double")
    r = F.greatest(F.datediff(d, _lit_date(recovery_start)), F.lit(0))
    f = (
        F.lit(1.0)
        - F.lit(depth) * F.exp(-(t * t) / F.lit(2.0 * sigma * sigma))
        + F.lit(depth) * (F.lit(1.0) - F.exp(F.lit(-rate) * r))
    )
    return F.when(t < 0, F.lit(1.0)).otherwise(clamp(f, 0.1, 1.2))


def ramp_factor(date="date", opening="opening", ramp_months: int = 6) -> Column:
    """min((months since opening + 1) / n, 1); 1.0 before opening, with no opening or n <= 0."""
    if ramp_months <= 0:
        return F.lit(1.0)
    m = D.months_between_months(_col(opening), _col(date))
    return F.when(m.isNull() | (m < 0), F.lit(1.0)).otherwise(
        F.least((m + 1) / F.lit(float(ramp_months)), F.lit(1.0))
    )


def noise_factor(*ids, stddev: float = 0.05, seed: int = 1) -> Column:
    """1 + stddev * z with z a keyed standard-normal draw, clamped to [0.1, 2.0]."""
    return clamp(F.lit(1.0) + F.lit(stddev) * keyed_normal(seed, *ids), 0.1, 2.0)


def holiday_factor(is_holiday="is_holiday") -> Column:
    """0.0 on a holiday, else 1.0."""
    return F.when(_col(is_holiday), F.lit(0.0)).otherwise(F.lit(1.0))


def combine(factors: Sequence) -> Column:
    """Product of the factors, a null factor counting as 1 (no factors gives 1)."""
    out = F.lit(1.0)
    for f in factors:
        out = out * F.coalesce(_col(f).cast("double"), F.lit(1.0))
    return out


def truncated_volume(base, total, scale: float = 1.0) -> Column:
    """base x total x scale truncated toward zero to an int."""
    return (_col(base) * _col(total) * F.lit(scale)).cast("int")


def event_progress(date="date", event_start="2020-03-01", event_end="2022-12-31") -> dict[str, Column]:
    """Days since an event (null before it) and progress = days / max(event length, 1)."""
    days = F.datediff(_col(date), _lit_date(event_start))
    length = F.greatest(F.datediff(_lit_date(event_end), _lit_date(event_start)), F.lit(1))
    since = F.when(days >= 0, days)
    return {"days_since_event": since, "event_progress": since / length}

