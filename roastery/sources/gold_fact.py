"""The stored gold sales fact, kept current from changes instead of being rebuilt.

The table is a stack of layers. New sales lines make a layer of their own. When prices, costs or tax
rates change, the lines of those products and stores are joined again, and the new layer hides
their rows in the layers below. So new lines never cause old ones to be read, and a correction
touches only what it changes. The rows are always those of a full rebuild.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.operators import star
from roastery.sources import writers
from roastery.sources.schemas import columns
from roastery.streaming.files import create_marker, file_names

ROWS = columns(
    "date_key INT, store_key BIGINT, product_key BIGINT, customer_key BIGINT, quantity_sold INT, gross_revenue_usd DOUBLE, "
    "net_revenue_usd DOUBLE, vat_usd DOUBLE, cost_of_goods_usd DOUBLE"
)
#: What gold rows take from the dimensions; a change in anything else leaves them as they are.
PRODUCT = columns("product_key BIGINT, list_price_usd DOUBLE, cost_of_goods_usd DOUBLE")
STORE = columns("store_key BIGINT, tax_rate DOUBLE")
CHANGED = columns("dimension STRING, key BIGINT")


@dataclass(frozen=True)
class GoldFact:
    """Gold rows below ``root``. An empty marker file, written last, names each finished layer; readers
    use no others, so they see a refresh whole or not at all. One writer at a time is assumed."""

    root: str

    def layers(self, spark: SparkSession) -> list[str]:
        """Names of the finished layers, oldest first."""
        return sorted(file_names(spark, f"{self.root}/finished"))

    def read(self, spark: SparkSession, layers: list[str] | None = None) -> DataFrame:
        """The gold fact, as it is now or as it was with the given ``layers``."""
        layers = self.layers(spark) if layers is None else layers
        rows = self._stored(spark, "rows", ROWS, layers)
        changed = self._stored(spark, "changed", CHANGED, layers)
        for dimension in ("product", "store"):
            newest = changed.where(F.col("dimension") == dimension).groupBy(F.col("key").alias(f"{dimension}_key"))
            newest = newest.agg(F.max("layer").alias("since"))
            rows = rows.join(newest, f"{dimension}_key", "left").where("since IS NULL OR layer >= since").drop("since")
        return rows.select(*ROWS.names)

    def changed(self, spark: SparkSession, product: DataFrame, store: DataFrame) -> DataFrame:
        """Keys (``dimension``, ``key``) whose prices, costs or tax rates differ from those the table was built with."""
        last = self.layers(spark)[-1:]
        found = None
        for dimension, now, schema in (("product", product, PRODUCT), ("store", store, STORE)):
            now, before = now.select(*schema.names), self._stored(spark, dimension, schema, last).select(*schema.names)
            differing = now.exceptAll(before).unionByName(before.exceptAll(now))
            keys = differing.select(F.lit(dimension).alias("dimension"), F.col(f"{dimension}_key").alias("key")).where("key IS NOT NULL").distinct()
            found = keys if found is None else found.unionByName(keys)
        return found

    def refresh(self, new_lines: DataFrame, earlier_lines: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
        """Add ``new_lines`` and bring the rows of ``earlier_lines`` up to date with the dimension rows.

        ``earlier_lines`` are all lines of earlier refreshes; they are read only if a dimension row
        changed. Returns the gold fact.
        """
        spark = new_lines.sparkSession
        layer = f"{len(self.layers(spark)) + 1:08d}-{uuid.uuid4().hex}"
        changed = writers.materialize(self.changed(spark, product, store), self._path("changed", layer))
        lines = new_lines.select(*star.LINE_COLUMNS)
        if self.layers(spark) and not changed.isEmpty():
            lines = lines.unionByName(_lines_of(earlier_lines, changed).select(*star.LINE_COLUMNS))
        gold = star.gold_fact(lines, product, store).select(*[F.col(f.name).cast(f.dataType) for f in ROWS])
        writers.clustered_write(gold, self._path("rows", layer), ["store_key", "date_key"], along_curve=True)
        writers.write_table(product.select(*PRODUCT.names), self._path("product", layer))
        writers.write_table(store.select(*STORE.names), self._path("store", layer))
        create_marker(spark, f"{self.root}/finished/{layer}")
        return self.read(spark)

    def _path(self, part: str, layer: str) -> str:
        return f"{self.root}/{part}/layer={layer}"

    def _stored(self, spark: SparkSession, part: str, schema: StructType, layers: list[str]) -> DataFrame:
        """Rows of the given layers with the name of their ``layer``."""
        whole = StructType([*schema.fields, *columns("layer STRING").fields])
        if not layers:
            return spark.createDataFrame([], whole)
        return spark.read.schema(whole).option("basePath", f"{self.root}/{part}").parquet(*[self._path(part, layer) for layer in layers])


def _lines_of(lines: DataFrame, changed: DataFrame) -> DataFrame:
    """The lines whose product or store is among the changed keys, each once."""
    for dimension in ("product", "store"):
        keys = changed.where(F.col("dimension") == dimension).select(F.col("key").alias(f"{dimension}_key"), F.lit(True).alias(f"new_{dimension}"))
        lines = lines.join(keys, f"{dimension}_key", "left")
    return lines.where("new_product OR new_store")
