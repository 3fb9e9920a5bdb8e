"""Revenue by store and month over time, free of double counting, and customers by what they buy.

Sales rows arrive as metric rows (see :func:`roastery.operators.star.metric_rows`). They are summed
to one row per store and month before anything is compared, so every later step works on a table that
the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.operators import star
from roastery.session import ensure_checkpoint_dir


def sales_month() -> Column:
    """First day of the month of a sales row; null if its key is no date."""
    return F.trunc(D.date_from_key("date_key"), "month").alias("month")


def monthly_revenue(rows: DataFrame) -> DataFrame:
    """Gross revenue (``revenue``) per store and month."""
    sums = rows.groupBy("store_key", sales_month()).agg(F.coalesce(F.sum("gross_revenue_usd"), F.lit(0.0)).alias("revenue"))
    return sums.where(F.col("month").isNotNull())


def full_months(store: DataFrame) -> DataFrame:
    """Months in which a store is open on every day, in any of its ranges."""
    tasks = 2 * store.sparkSession.sparkContext.defaultParallelism
    ranges = star.store_ranges(store, star.OPEN_END).where("start_date <= end_date").repartition(tasks, "store_key")
    # Of ranges that overlap, the later one counts from the day after the earlier ones end.
    earlier = Window.partitionBy("store_key").orderBy("start_date", "end_date").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("start_date", F.date_add(F.max("end_date").over(earlier), 1))
    apart = ranges.select("store_key", start.alias("start_date"), "end_date").where("start_date <= end_date")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    days = F.datediff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + 1
    open_days = apart.select("*", F.explode(months).alias("month")).groupBy("store_key", "month").agg(F.sum(days).alias("days"))
    return open_days.where(F.col("days") == F.dayofmonth(F.last_day("month"))).drop("days")


def same_store_growth(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Each month's revenue of the stores open throughout it and throughout the same month a year before,
    against their revenue in that earlier month."""
    full = full_months(store).where(F.col("store_key").isNotNull()).select("store_key", "month", F.lit(0.0).alias("revenue"), F.lit(1).alias("open"))
    months = monthly_revenue(rows).withColumn("open", F.lit(0)).unionByName(full)
    # Every month counts for itself and, as the earlier one, for the month a year later.
    uses = F.array(
        F.struct(F.col("month"), F.col("revenue").alias("now"), F.lit(0.0).alias("before"), F.col("open"), F.lit(0).alias("open_before")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(0.0).alias("now"), F.col("revenue").alias("before"), F.lit(0).alias("open"), F.col("open").alias("open_before")),
    )
    sums = months.select("store_key", F.inline(uses)).groupBy("store_key", "month").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("open").alias("open"), F.max("open_before").alias("open_before")
    )
    totals = sums.where("open = 1 AND open_before = 1").groupBy("month").agg(
        F.count(F.lit(1)).alias("comparable_stores"),
        F.coalesce(F.sum("now"), F.lit(0.0)).alias("revenue_usd"),
        F.coalesce(F.sum("before"), F.lit(0.0)).alias("previous_year_revenue_usd"),
    )
    ratio = F.col("revenue_usd") / F.nullif(F.col("previous_year_revenue_usd"), F.lit(0.0))
    return totals.withColumn("growth_pct", 100 * (ratio - 1))


def disruption_impact(
    rows: DataFrame, store: DataFrame, baseline_start: str = "2019-03-01", start: str = "2020-03-01", end: str = "2022-12-01"
) -> DataFrame:
    """What each store sold during a disruption against the year before it, by calendar month.

    ``start`` and ``end`` are the disruption's first and last month, ``baseline_start`` the first of the
    twelve months compared with, which end before it. Only stores open in all of these twelve count, and
    months without revenue then are skipped. ``recovered_month`` is the first month after the worst one
    with at least the revenue of its baseline.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    month, base = F.col("month"), F.lit(baseline_start).cast("date")
    in_baseline = month.between(base, F.add_months(base, 11))
    revenue = monthly_revenue(rows).withColumn("revenue", F.round("revenue", 2)).checkpoint()
    whole_year = full_months(store).where(in_baseline).groupBy("store_key").count().where("count = 12")
    baseline = revenue.where(in_baseline & (F.col("revenue") > 0)).join(whole_year, "store_key", "left_semi").select(
        "store_key", F.month("month").alias("nth"), F.col("revenue").alias("baseline")
    )
    months = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))
    same = F.filter(months, lambda m: F.month(m) == F.col("nth"))
    expected = baseline.select("store_key", "baseline", F.explode(same).alias("month"))
    ratio = F.round(F.col("revenue") / F.col("baseline"), 6)
    worst = expected.join(revenue, ["store_key", "month"], "left").fillna(0.0, ["revenue"]).groupBy("store_key").agg(
        F.sum("baseline").alias("baseline_usd"), F.sum("revenue").alias("actual_usd"),
        F.min(F.struct(ratio.alias("ratio"), month.alias("month"))).alias("lowest"),
    )
    again = (
        revenue.withColumn("nth", F.month("month")).join(baseline, ["store_key", "nth"]).where("revenue >= baseline")
        .join(worst.select("store_key", "lowest"), "store_key").where("month > lowest.month")
        .groupBy("store_key").agg(F.min("month").alias("recovered_month"))
    )
    return worst.join(again, "store_key", "left").select(
        "store_key", "baseline_usd", "actual_usd", F.col("lowest.month").alias("lowest_month"),
        F.col("lowest.ratio").alias("lowest_ratio"), "recovered_month",
    )


def month_close(rows: DataFrame, days_after: Sequence[int] = (1, 7, 30, 60)) -> DataFrame:
    """How much of a month's revenue had landed when its books closed, ``days_after`` days after the next month began."""
    rows = rows.select(sales_month(), "landed_at", "gross_revenue_usd").where(F.col("month").isNotNull())
    sums = []
    for n in days_after:
        known = F.col("landed_at") < F.date_add(F.add_months("month", 1), n).cast("timestamp")
        sums += [F.sum(F.when(known, F.col("gross_revenue_usd"))).alias(f"known_{n}"), F.count_if(~known).alias(f"late_{n}")]
    months = rows.groupBy("month").agg(F.coalesce(F.sum("gross_revenue_usd"), F.lit(0.0)).alias("final_revenue_usd"), *sums)
    closes = F.array(*[
        F.struct(
            F.lit(n).alias("days_after"),
            F.coalesce(f"known_{n}", F.lit(0.0)).alias("known_revenue_usd"),
            F.col(f"late_{n}").alias("late_rows"),
        )
        for n in days_after
    ])
    return months.select("month", "final_revenue_usd", F.inline(closes)).select(
        "month", "days_after", "known_revenue_usd", "final_revenue_usd",
        (F.col("known_revenue_usd") / F.nullif(F.col("final_revenue_usd"), F.lit(0.0))).alias("known_share"), "late_rows",
    )


def one_row_per_key(product: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What gold rows take from the dimensions, one row per key: the dearest version of a product and the
    highest tax rate of a store. Nulls rank lowest."""
    prices = product.groupBy("product_key").agg(F.max(F.struct("list_price_usd", "cost_of_goods_usd")).alias("p"))
    return prices.select("product_key", "p.*"), store.groupBy("store_key").agg(F.max("tax_rate").alias("tax_rate"))


def clean_gold_fact(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """The gold sales fact with every sales line once, however often it or its dimension rows are repeated."""
    return star.gold_fact(fact.distinct(), *one_row_per_key(product, store))


def inflation_by_month(reported: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows, gross revenue and profit per month in two versions of the gold fact."""

    def sums(rows: DataFrame, name: str) -> DataFrame:
        profit = F.sum("gross_revenue_usd") - F.sum("cost_of_goods_usd") - F.sum("vat_usd")
        return rows.groupBy(sales_month()).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"),
            F.sum("gross_revenue_usd").alias(f"{name}_gross_usd"),
            profit.alias(f"{name}_profit_usd"),
        ).where(F.col("month").isNotNull())

    return sums(reported, "reported").join(sums(clean, "clean"), "month").select(
        "month", "reported_rows", "clean_rows", "reported_gross_usd", "clean_gross_usd", "reported_profit_usd", "clean_profit_usd"
    )


def purchases(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Sales lines with a quantity above zero by customers of the customer dimension, with their segment."""
    bought = star.customer_lookup(fact.where("quantity_sold > 0"), store)
    return bought.where(F.col("customer_loyalty_segment").isNotNull())


def customer_retention(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Of the customers who first bought in one month, by segment, how many bought again in each later month.

    Lines are reduced to one row per customer and month first, so the most frequent buyer weighs no more
    than the calendar has months.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    segment = F.col("customer_loyalty_segment").alias("loyalty_segment")
    months = purchases(fact, store).select("customer_key", segment, sales_month()).where(F.col("month").isNotNull()).distinct()
    first = F.min("month").over(Window.partitionBy("customer_key"))
    since = D.months_between_months(F.col("cohort_month"), F.col("month")).cast("int").alias("months_since")
    cohort = months.withColumn("cohort_month", first).groupBy("cohort_month", "loyalty_segment", since)
    active = cohort.agg(F.count(F.lit(1)).alias("active_customers")).checkpoint()
    last = active.agg(F.max(F.add_months("cohort_month", F.col("months_since")))).first()[0]
    ahead = F.sequence(F.lit(0), D.months_between_months(F.col("cohort_month"), F.lit(last).cast("date")).cast("int"))
    grid = active.where("months_since = 0").select(
        "cohort_month", "loyalty_segment", F.explode(ahead).alias("months_since"), F.col("active_customers").alias("cohort_customers")
    )
    found = grid.join(active, ["cohort_month", "loyalty_segment", "months_since"], "left").fillna(0, ["active_customers"])
    return found.withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


def product_affinity(fact: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """For every pair of products that a customer bought both of, how many did, and how far that exceeds chance.

    A customer's products are a set within the product dimension, and pairs are counted in each task
    before they are shuffled.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    known = purchases(fact, store).join(product.select("product_key").distinct(), "product_key", "left_semi")
    bought = known.groupBy("customer_key").agg(F.collect_set("product_key").alias("items"))
    # A product paired with itself counts its buyers, and null with null counts all customers.
    bought = bought.select(F.array_append("items", F.lit(None).cast("long")).alias("items"))
    pairs = bought.select(F.explode("items").alias("a"), "items").select(
        "a", F.explode(F.filter("items", lambda b: b.eqNullSafe(F.col("a")) | (b > F.col("a")))).alias("b")
    )
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.where("a IS NULL").agg(F.max("n")).first()[0]
    own = counts.where("a = b")
    chance = F.col("customers_a") * F.col("customers_b")
    return (
        counts.where("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("customers_both"))
        .join(own.select(F.col("a").alias("product_a"), F.col("n").alias("customers_a")), "product_a")
        .join(own.select(F.col("a").alias("product_b"), F.col("n").alias("customers_b")), "product_b")
        .select(
            "product_a", "product_b", "customers_a", "customers_b", "customers_both",
            (F.col("customers_both") * F.lit(total).cast("double") / chance).alias("lift"),
        )
    )


SEGMENTS = ("Occasional", "Regular", "Loyalist")


def loyalty_review(rows: DataFrame, store: DataFrame, fiscal_year: int = 2026) -> DataFrame:
    """Every customer's segment beside the one they earned by what they spent in a fiscal year.

    Customers are ranked within their store, which has a fixed number of them.
    """
    spent = rows.where(D.fiscal_year(D.date_from_key("date_key")) == fiscal_year).groupBy("customer_key").agg(
        F.round(F.sum("gross_revenue_usd"), 2).alias("spend_usd")
    )
    customers = star.customer_dimension(store).select("customer_key", F.col("loyalty_segment").alias("current_segment"))
    known = customers.join(spent, "customer_key", "left").fillna(0.0, ["spend_usd"])
    own_store = Window.partitionBy(F.floor(F.col("customer_key") / 100000)).orderBy(F.desc("spend_usd"), "customer_key")
    earned = F.when(F.col("spend_usd") > 0, star.customer_segment(F.row_number().over(own_store))).otherwise("Occasional")
    order = F.array(*map(F.lit, SEGMENTS))
    step = F.array_position(order, F.col("earned_segment")) - F.array_position(order, F.col("current_segment"))
    move = F.when(step > 0, "up").when(step < 0, "down").otherwise("same")
    return known.withColumn("earned_segment", earned).select(
        "customer_key", "current_segment", "spend_usd", "earned_segment", move.alias("move")
    )
