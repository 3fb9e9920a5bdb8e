"""Typed access to the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.session import table_path, use_utc
from roastery.sources.schemas import BY_NAME


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema.

    The columns are selected and cast by name, so a file written with a wider or
    differently ordered schema still yields exactly the declared columns; Parquet
    column pruning and filter push-down still apply to the scan.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    schema = BY_NAME.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy, typed handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in BY_NAME:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
