"""The sales medallion job: landed files -> silver tables (streams) -> gold tables (batch),
and a streaming daily aggregate per store.

Silver tables are append-only file-sink streams with their own checkpoints: a rerun
reads only files it has not seen, so it adds nothing when nothing new has landed. Gold
is rebuilt whole from silver on every run and stored clustered by (store_key, date_key),
so a rerun without new files reproduces the same gold rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastery.functions import dates as D
from roastery.operators import star
from roastery.sources import writers
from roastery.sources.schemas import DIM_PRODUCT, DIM_STORE, FACT_SALES_RAW, columns
from roastery.streaming.batches import BatchTable
from roastery.streaming.files import BatchKey, folder_stream, landed_stream, run_batches, to_file_table

SILVER = {"fact_sales_raw": FACT_SALES_RAW, "dim_store": DIM_STORE, "dim_product": DIM_PRODUCT}
SILVER_NAMES = {"fact_sales_raw": "silver_sales", "dim_store": "silver_store", "dim_product": "silver_product"}


@dataclass(frozen=True)
class SalesTables:
    """Where one deployment keeps its silver and gold tables and stream progress."""

    root: str

    def silver(self, landed: str) -> str:
        return f"{self.root}/silver/{SILVER_NAMES[landed]}"

    def checkpoint(self, landed: str) -> str:
        return f"{self.root}/_checkpoints/{SILVER_NAMES[landed]}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"


def ingest_silver(spark: SparkSession, data_dir: str, tables: SalesTables, landed: str) -> DataFrame:
    """Append newly landed files of one table to its silver table; returns the silver table."""
    to_file_table(landed_stream(spark, data_dir, landed), tables.silver(landed), tables.checkpoint(landed))
    return read_silver(spark, tables, landed)


def ingest_csv_silver(spark: SparkSession, landing_dir: str, tables: SalesTables, landed: str) -> DataFrame:
    """Append newly landed comma-separated files (with a header) of one dimension to its
    silver table under the declared schema; returns the silver table."""
    stream = folder_stream(spark, landing_dir, SILVER[landed], "csv")
    to_file_table(stream, tables.silver(landed), tables.checkpoint(landed))
    return read_silver(spark, tables, landed)


def read_silver(spark: SparkSession, tables: SalesTables, landed: str) -> DataFrame:
    schema: StructType = SILVER[landed]
    return spark.read.schema(schema).parquet(tables.silver(landed))


def build_gold(spark: SparkSession, tables: SalesTables) -> dict[str, DataFrame]:
    """Rebuild the gold fact (clustered) and gold store and product dimensions from silver."""
    fact = read_silver(spark, tables, "fact_sales_raw")
    store = read_silver(spark, tables, "dim_store")
    product = read_silver(spark, tables, "dim_product")
    gold_fact = writers.clustered_write(
        star.gold_fact(fact, product, store), tables.gold("fact_sales"), ["store_key", "date_key"]
    )
    gold_store = writers.materialize(star.gold_store_dimension(store), tables.gold("dim_store"))
    gold_product = writers.materialize(star.gold_product_dimension(product), tables.gold("dim_product"))
    return {"fact_sales": gold_fact, "dim_store": gold_store, "dim_product": gold_product}


def refresh(spark: SparkSession, data_dir: str, tables: SalesTables, run: str = "latest") -> tuple[DataFrame, DataFrame]:
    """One run of the whole job. Returns (gold fact, row counts of every table written);
    the counts are stored under ``_counts/<run>`` as soon as the tables are written."""
    counts = None
    for landed in SILVER:
        silver = ingest_silver(spark, data_dir, tables, landed)
        c = silver.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"silver.{SILVER_NAMES[landed]}").alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    gold = build_gold(spark, tables)
    for name, df in gold.items():
        counts = counts.unionByName(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"gold.{name}").alias("table_name"), "row_count")
        )
    return gold["fact_sales"], writers.materialize(counts, f"{tables.root}/_counts/{run}")


# --------------------------------------------------------------------------------------
# Streaming daily aggregate.

DAILY_PARTIAL_SCHEMA = columns(
    "store_key BIGINT, date DATE, line_count BIGINT, quantity BIGINT, gross_revenue_usd DOUBLE"
)


def daily_partials(lines: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """Per (store_key, date) partial sums of one micro-batch of lines matched to the
    static product and store tables."""
    rows = star.metric_rows(lines, product, store, (), ())
    return rows.groupBy("store_key", D.date_from_key("date_key").alias("date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity_sold").cast("bigint").alias("quantity"),
        F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
    )


def stream_daily(
    spark: SparkSession, data_dir: str, product: DataFrame, store: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Aggregate newly landed lines into per-batch partial daily sums (replay-safe), then
    return the current daily table: the partials summed per (store_key, date).

    No watermark is needed: a line landing any number of days late only adds a partial
    for its day, and no unbounded state is kept in the stream.
    """
    partials = BatchTable(f"{root}/store_daily_partials", DAILY_PARTIAL_SCHEMA)
    partials.ensure(spark)
    lines = landed_stream(spark, data_dir, "fact_sales_raw", max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, key: BatchKey) -> None:
        partials.write(daily_partials(batch, product, store), key)

    # A stream that lost its checkpoint has read every line again, so only its own sums count.
    stream = run_batches(lines, handle, f"{root}/_checkpoints/store_daily")
    return partials.read(spark, F.col("stream_id") == stream.id).groupBy("store_key", "date").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
    )
