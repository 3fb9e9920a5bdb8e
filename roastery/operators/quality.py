"""Data checks on raw sales lines before they reach the gold fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.operators.series import admitted, store_profile
from roastery.sources import writers

#: Every check, in report order.
CHECKS = [
    "null_customer", "unknown_customer", "unknown_product", "unknown_store",
    "bad_quantity", "repeated_row", "outside_active_range", "late_arrival",
]


def line_checks(fact: DataFrame, store: DataFrame, product: DataFrame, customers_per_store: int = 2000) -> DataFrame:
    """Each line with the names of the row-level checks it fails (array, may be empty).

    Store ranges and product keys are one row per key, joined as broadcasts when small,
    so no line is multiplied and the hot store needs no shuffle.
    """
    prof = store_profile(store).select("store_key", F.col("ranges").alias("_ranges"))
    keys = product.select("product_key").distinct().withColumn("_known_product", F.lit(True))
    rows = fact.join(prof, "store_key", "left").join(keys, "product_key", "left")
    d = D.date_from_key("date_key")
    local = F.col("customer_key") - F.col("store_key") * 100000
    checks = {
        "null_customer": F.col("customer_key").isNull(),
        "unknown_customer": F.col("customer_key").isNotNull() & ~F.coalesce(local.between(1, customers_per_store), F.lit(False)),
        "unknown_product": F.col("_known_product").isNull(),
        "unknown_store": F.col("_ranges").isNull(),
        "bad_quantity": F.col("quantity_sold").isNull() | (F.col("quantity_sold") <= 0),
        "outside_active_range": F.col("_ranges").isNotNull() & ~F.coalesce(admitted(F.col("_ranges"), d), F.lit(False)),
        "late_arrival": F.coalesce(
            F.col("landed_at") > (F.to_timestamp(d) + F.expr("INTERVAL 2 DAYS")), F.lit(False)
        ),
    }
    failed = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull())
    return rows.select(*fact.columns, failed.alias("failed_checks"))


def repeated_rows(fact: DataFrame) -> DataFrame:
    """Copies beyond the first of identical lines (one row per extra copy).

    Hardly any line has a copy, so counting lines before they are shuffled would only hold them all in memory.
    """
    copy = F.row_number().over(Window.partitionBy(*fact.columns).orderBy(F.lit(1)))
    return fact.withColumn("_copy", copy).where(F.col("_copy") > 1).drop("_copy")


def sales_quality_report(fact: DataFrame, store: DataFrame, product: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the lines failing each check; failing lines go to a quarantine table with the
    check name (a line failing several checks appears once per check)."""
    flagged = line_checks(fact, store, product).select(*fact.columns, F.explode("failed_checks").alias("check_name"))
    repeats = repeated_rows(fact).withColumn("check_name", F.lit("repeated_row"))
    quarantine = writers.materialize(flagged.unionByName(repeats), quarantine_path)
    counts = quarantine.groupBy("check_name").agg(F.count(F.lit(1)).alias("failing_rows"))
    names = counts.sparkSession.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows")
    )
