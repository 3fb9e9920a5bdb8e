"""The sales star schema: gold fact, dimensions and the row-level clean-up steps around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.operators.joins import join_dimension

#: The last day of a store without a closing date.
OPEN_END = "2026-12-31"

#: Columns that a gold row takes from its sales line.
LINE_COLUMNS = ["date_key", "store_key", "product_key", "customer_key", "quantity_sold"]

#: Columns of the gold sales fact, in order.
GOLD_FACT_COLUMNS = [
    "date_key", "store_key", "product_key", "customer_key", "quantity_sold",
    "gross_revenue_usd", "net_revenue_usd", "vat_usd", "cost_of_goods_usd",
]

#: The gold store dimension keeps every landed store column except the two dates.
GOLD_STORE_COLUMNS = [
    "store_key", "store_name", "store_type", "city", "neighborhood_or_channel", "is_online",
    "store_area_sqm", "seating_capacity", "num_employees", "store_manager", "tax_rate",
    "country_name", "country_iso2", "country_iso3", "state_province", "state_iso2",
    "county_district", "postal_code", "latitude", "longitude",
]

GOLD_PRODUCT_COLUMNS = [
    "product_key", "product_name", "product_category", "product_subcategory", "is_beans",
    "available_in_store", "available_online", "list_price_usd", "cost_of_goods_usd",
]

#: Leftover helper columns of the sales generator that should not reach analysts.
HELPER_COLUMNS = [
    "launch_ramp_factor", "txn_seq", "random_impact_factor", "holiday_impact_factor",
    "day_of_week_impact_factor", "total_impact_factor", "simulated_volume", "base_volume",
]


def line_financials(
    df: DataFrame,
    price: str = "list_price_usd",
    quantity: str = "quantity_sold",
    tax: str = "tax_rate",
    unit_cost: str = "cost_of_goods_usd",
) -> DataFrame:
    """Per-line money: gross = price x qty, net = gross / (1 + tax), vat = tax x gross,
    cost = unit cost x qty. Net treats the price as tax-inclusive and VAT as tax-exclusive,
    so net + vat is not gross; nulls propagate."""
    gross = F.col(price) * F.col(quantity)
    return df.withColumns(
        {
            "gross_revenue_usd": gross,
            "net_revenue_usd": F.try_divide(gross, F.lit(1.0) + F.col(tax)),
            "vat_usd": F.col(tax) * gross,
            "cost_of_goods_usd": F.col(unit_cost) * F.col(quantity),
        }
    )


def metric_rows(
    fact: DataFrame,
    product: DataFrame,
    store: DataFrame,
    product_cols: Sequence[str] = ("product_name", "product_category", "product_subcategory"),
    store_cols: Sequence[str] = ("store_name", "store_type", "city", "is_online", "latitude", "longitude"),
) -> DataFrame:
    """Sales lines matched to every product row and store row with their keys, with money.

    Inner joins: lines without a product or store vanish, and a key held by several
    dimension rows multiplies its lines (use :func:`dimension_key_check` to find them).
    Only the listed attributes travel with the lines.
    """
    prod = product.select("product_key", "list_price_usd", "cost_of_goods_usd", *product_cols)
    stor = store.select("store_key", "tax_rate", *store_cols)
    joined = join_dimension(join_dimension(fact, prod, "product_key"), stor, "store_key")
    return line_financials(joined).drop("list_price_usd", "tax_rate")


def gold_fact(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """The gold sales fact: one row per matching (line, product row, store row)."""
    return metric_rows(fact, product, store, (), ()).select(*GOLD_FACT_COLUMNS)


def gold_store_dimension(store: DataFrame) -> DataFrame:
    """Promote silver stores to gold: the fixed twenty columns, no filter, no dedup."""
    return store.select(*GOLD_STORE_COLUMNS)


def gold_product_dimension(product: DataFrame) -> DataFrame:
    """Promote silver products to gold with all nine columns."""
    return product.select(*GOLD_PRODUCT_COLUMNS)


def store_ranges(store: DataFrame, open_end_default: str | None = None) -> DataFrame:
    """Distinct active ranges (store_key, start_date, end_date) of the store rows.

    A missing, empty or malformed opening date gives a null start; a null closing date
    gives ``open_end_default`` (null when not given).
    """
    end = D.parse_iso_date("close_date")
    if open_end_default is not None:
        end = F.coalesce(end, F.lit(open_end_default).cast("date"))
    return store.select(
        "store_key",
        D.parse_iso_date("open_date").alias("start_date"),
        end.alias("end_date"),
    ).distinct()


def date_spine(store: DataFrame, open_end_default: str = OPEN_END) -> DataFrame:
    """One row per day of each distinct store range, both ends inclusive.

    Ranges without a valid start give nothing; a reversed range gives no rows. Ranges are few and
    their days are many, so they are dealt to all tasks before their days are listed.
    """
    tasks = 2 * store.sparkSession.sparkContext.defaultParallelism
    ranges = store_ranges(store, open_end_default).where(F.col("start_date").isNotNull()).repartition(tasks, "store_key", "start_date")
    days = F.when(
        F.col("start_date") <= F.col("end_date"),
        F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY")),
    )
    return ranges.select("store_key", "start_date", "end_date", F.explode(days).alias("date"))


def store_channels(store: DataFrame) -> DataFrame:
    """One row per store_key: online when any of its rows is online; city of the
    alphabetically first row."""
    return store.groupBy("store_key").agg(
        F.coalesce(F.bool_or("is_online"), F.lit(False)).alias("online"),
        F.min("city").alias("city"),
    )


def customer_segment(local_id: Column, loyal: int = 80, regular: int = 500) -> Column:
    """Loyalist up to ``loyal``, Regular up to ``regular``, else Occasional."""
    return (
        F.when(local_id <= loyal, "Loyalist")
        .when(local_id <= regular, "Regular")
        .when(local_id.isNotNull(), "Occasional")
    )


def _customer_attributes(
    local_id: Column, online: Column, city: Column, home_barista_max: int = 150
) -> dict[str, Column]:
    return {
        "loyalty_segment": customer_segment(local_id),
        "channel_preference": F.when(online, "Online").otherwise("In-store"),
        "is_home_barista": online | (local_id <= home_barista_max),
        "city": F.when(online, "Various / Online").otherwise(city),
    }


def customer_dimension(store: DataFrame, customers_per_store: int = 2000) -> DataFrame:
    """The customer dimension: ``customers_per_store`` customers per distinct store,
    key = store_key x 100000 + local id, with segment, channel, home-barista flag, city.

    Rows are generated per store with ``explode(sequence)``, so the work spreads over
    the store partitions instead of a cross join.
    """
    local = F.col("local_id")
    return (
        store_channels(store)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(customers_per_store))).alias("local_id"))
        .select(
            (F.col("store_key") * 100000 + local).alias("customer_key"),
            *[c.alias(n) for n, c in _customer_attributes(local, F.col("online"), F.col("city")).items()],
        )
    )


def customer_lookup(fact: DataFrame, store: DataFrame, customers_per_store: int = 2000) -> DataFrame:
    """Attach customer attributes to lines without materialising the customer dimension.

    A customer key encodes its store and local id, so the attributes follow from one
    join to the per-store channel table. Null or unknown keys (no such store, or a local
    id outside 1..customers_per_store) give null attributes and the line stays.
    """
    channels = store_channels(store).select(
        F.col("store_key").alias("_cust_store"),
        F.col("online").alias("_cust_online"),
        F.col("city").alias("_cust_city"),
    )
    lines = fact.withColumns(
        {
            "_cust_store": F.when(
                (F.col("customer_key") % 100000).between(1, customers_per_store),
                F.floor(F.col("customer_key") / 100000),
            ),
            "_cust_local": (F.col("customer_key") % 100000).cast("int"),
        }
    )
    joined = join_dimension(lines, channels, "_cust_store", "left")
    attrs = _customer_attributes(F.col("_cust_local"), F.col("_cust_online"), F.col("_cust_city"))
    known = F.col("_cust_online").isNotNull()
    return joined.withColumns(
        {f"customer_{n}": F.when(known, c) for n, c in attrs.items()}
    ).drop("_cust_store", "_cust_local", "_cust_online", "_cust_city")


def date_dimension(spark: SparkSession, start: str, end, holidays: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end`` (a date string or a one-row DataFrame
    column expression), with calendar attributes and a public-holiday flag."""
    if isinstance(end, str):
        bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    else:
        bounds = end.select(F.lit(start).cast("date").alias("s"), F.col("end_date").alias("e"))
    days = bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("date"))
    hol = holidays.select(F.col("holiday_date").alias("date")).distinct().withColumn(
        "is_public_holiday", F.lit(True)
    )
    attrs = D.calendar_attributes("date")
    out = days.join(hol, "date", "left").select(
        attrs["date_key"].alias("date_key"),
        "date",
        *[attrs[k].alias(k) for k in ["year", "month", "day", "calendar_week", "day_of_week", "day_name", "is_weekend", "season"]],
        F.coalesce("is_public_holiday", F.lit(False)).alias("is_public_holiday"),
    )
    return out


def dimension_key_check(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys held by more than one row of a dimension, with the number of rows and of
    distinct whole-row versions (1 means exact repeats only)."""
    parts = []
    for table_name, (df, key) in dims.items():
        parts.append(
            df.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*df.columns)).alias("distinct_versions"),
            )
            .where(F.col("row_count") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_versions")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_helpers(df: DataFrame, names: Sequence[str] = HELPER_COLUMNS) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def expand_by_count(df: DataFrame, count_col: str, index_col: str = "unit_index") -> DataFrame:
    """Repeat each row ``count_col`` times with a 1-based index; null or < 1 gives no rows."""
    n = F.col(count_col)
    return df.withColumn(index_col, F.explode(F.when(n >= 1, F.sequence(F.lit(1), n))))


def patch_first_n(df: DataFrame, order: Sequence[Column], column: str, value, n: int = 20) -> DataFrame:
    """Overwrite ``column`` with ``value`` in the first ``n`` rows in ``order``; keep the rest.

    The first rows are found with a top-n (each task keeps its own n best, then one merge of
    n x tasks rows), tagged by a row id, and joined back through a broadcast of n ids, so
    the data is never sorted globally or funnelled through one partition.
    """
    tagged = df.withColumn("_row_id", F.monotonically_increasing_id())
    first = tagged.orderBy(*order, F.col("_row_id")).limit(n).select("_row_id", F.lit(True).alias("_patch"))
    out = tagged.join(F.broadcast(first), "_row_id", "left")
    cast_to = dict(df.dtypes)[column]
    return out.withColumn(
        column, F.when(F.col("_patch"), F.lit(value).cast(cast_to)).otherwise(F.col(column))
    ).select(*df.columns)
