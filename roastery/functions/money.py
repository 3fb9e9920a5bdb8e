"""Display formats for measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Compact suffixes, largest first: (threshold, suffix).
COMPACT_STEPS = [(1e9, "B"), (1e6, "M"), (1e3, "K")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display(value, places: int = 2, compact: bool = True, currency: str = "") -> Column:
    """A number as text with ``places`` decimals, rounded half away from zero; null stays null.

    ``compact`` shortens thousands, millions and billions to K, M and B. There are no thousands
    separators, and a minus sign comes before the ``currency`` sign.
    """
    v = _col(value).cast("double")
    a = F.abs(v)
    shown = lambda x: F.format_string(f"%.{places}f", F.round(x, places))
    body = shown(a)
    for threshold, suffix in reversed(COMPACT_STEPS) if compact else ():
        body = F.when(a >= threshold, F.concat(shown(a / threshold), F.lit(suffix))).otherwise(body)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(sign, F.lit(currency), body))


def compact_usd(value, places: int = 2) -> Column:
    """USD with a compact suffix: 1234567.891 -> '$1.23M', -950 -> '-$950.00'."""
    return display(value, places, currency="$")
