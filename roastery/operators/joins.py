"""Join of a large table to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large table to a dimension.

    Spark broadcasts the dimension if its size in bytes, known from the files or measured at run
    time, is below the session's threshold; otherwise it shuffles and splits skewed keys (such as
    the online flagship store).
    """
    return fact.join(dim, on, how)
