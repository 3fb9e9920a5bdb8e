"""Sales jobs: each reads the stored tables of a data folder and answers one question.

Every job has the signature ``job(spark, data_dir, **parameters) -> DataFrame``.
Where a job's result can be stated in plain SQL, the SQL sits beside it as a constant
named for what it computes; the test suite runs it in DuckDB over the same Parquet files
and compares.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastery.functions import dates as D
from roastery.functions.money import compact_usd
from roastery.operators import star
from roastery.operators.metrics import MetricModel
from roastery.sources.tables import Tables


def model(spark: SparkSession, data_dir: str) -> MetricModel:
    """The metric model over the stored fact, product and store tables."""
    t = Tables(spark, data_dir)
    return MetricModel(t.fact_sales_raw, t.dim_product, t.dim_store)


# --------------------------------------------------------------------------------------
# Oracle building block: metric rows in DuckDB (fact matched to every product and store row).
METRIC_ROWS_SQL = """
WITH m AS (
  SELECT f.date_key, f.store_key, f.product_key, f.customer_key, f.quantity_sold,
         p.product_name, p.product_category, p.product_subcategory,
         s.store_name, s.store_type, s.city, s.is_online, s.latitude, s.longitude,
         p.list_price_usd * f.quantity_sold AS gross,
         p.list_price_usd * f.quantity_sold / (1 + s.tax_rate) AS net,
         s.tax_rate * (p.list_price_usd * f.quantity_sold) AS vat,
         p.cost_of_goods_usd * f.quantity_sold AS cost,
         CAST(try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_sales_raw f
  JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_store s ON s.store_key = f.store_key
)
"""


# --------------------------------------------------------------------------------------
# The stored query: gross revenue by fiscal year and channel, parameter bound by name.

FISCAL_CHANNEL_REVENUE_QUERY = """
SELECT fiscal_year, store_online, SUM(gross_revenue_usd) AS total_gross_revenue_usd
FROM {rows}
WHERE store_online = CAST(:onlinesales AS BOOLEAN) AND date IS NOT NULL
GROUP BY fiscal_year, store_online
ORDER BY fiscal_year, store_online
"""

FISCAL_CHANNEL_REVENUE_BOTH_QUERY = """
SELECT fiscal_year, store_online, SUM(gross_revenue_usd) AS total_gross_revenue_usd
FROM {rows}
WHERE store_online IS NOT NULL AND date IS NOT NULL
GROUP BY fiscal_year, store_online
ORDER BY fiscal_year, store_online
"""


def fiscal_channel_revenue(spark: SparkSession, data_dir: str, onlinesales: str | None = "false") -> DataFrame:
    """Gross revenue by fiscal year (June to May) and online flag for one channel.

    ``onlinesales`` is 'true' or 'false' (default offline stores) and is bound as a named
    SQL parameter, never spliced into the text; ``None`` returns both channels.
    """
    m = model(spark, data_dir)
    rows = m.rows().select(
        D.fiscal_year(D.date_from_key("date_key")).alias("fiscal_year"),
        F.col("is_online").alias("store_online"),
        D.date_from_key("date_key").alias("date"),
        "gross_revenue_usd",
    )
    if onlinesales is None:
        return spark.sql(FISCAL_CHANNEL_REVENUE_BOTH_QUERY, rows=rows)
    return spark.sql(FISCAL_CHANNEL_REVENUE_QUERY, args={"onlinesales": str(onlinesales)}, rows=rows)


GROSS_REVENUE_BY_FISCAL_YEAR_OFFLINE_SQL = METRIC_ROWS_SQL + """
SELECT CAST(year(d) + CASE WHEN month(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       is_online AS store_online, SUM(gross) AS total_gross_revenue_usd
FROM m WHERE is_online = false AND d IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def parameter_filter(spark: SparkSession, data_dir: str, onlinesales: str = "false") -> DataFrame:
    """Gold fact rows of one channel (named parameter, default offline) with a valid date."""
    m = model(spark, data_dir)
    rows = m.rows().where(
        (F.col("is_online") == F.lit(onlinesales).cast("boolean")) & D.date_from_key("date_key").isNotNull()
    )
    return rows.select(*star.GOLD_FACT_COLUMNS)


GOLD_ROWS_OFFLINE_SQL = METRIC_ROWS_SQL + """
SELECT date_key, store_key, product_key, customer_key, quantity_sold,
       gross AS gross_revenue_usd, net AS net_revenue_usd, vat AS vat_usd, cost AS cost_of_goods_usd
FROM m WHERE is_online = false AND d IS NOT NULL
"""


def default_period(spark: SparkSession, data_dir: str, as_of: str = "2026-12-31", days: int = 30) -> DataFrame:
    """Gold fact rows of the last ``days`` calendar days up to ``as_of`` (inclusive)."""
    m = model(spark, data_dir)
    end = date.fromisoformat(as_of)
    return m.rows().where(D.days_between(end - timedelta(days=days - 1), end)).select(*star.GOLD_FACT_COLUMNS)


GOLD_ROWS_LAST_30_DAYS_SQL = METRIC_ROWS_SQL + """
SELECT date_key, store_key, product_key, customer_key, quantity_sold,
       gross AS gross_revenue_usd, net AS net_revenue_usd, vat AS vat_usd, cost AS cost_of_goods_usd
FROM m WHERE d BETWEEN DATE '2026-12-31' - INTERVAL 29 DAY AND DATE '2026-12-31'
"""


# --------------------------------------------------------------------------------------
# Metric-model questions.

ADDITIVE_MEASURES = [
    "total_orders", "total_quantity_sold", "total_gross_revenue_usd",
    "total_net_revenue_usd", "total_cost_of_goods_usd", "total_profit_usd",
]


def metric_query(
    spark: SparkSession,
    data_dir: str,
    dims=("product_category", "store_online", "date_year"),
    measures=tuple(ADDITIVE_MEASURES),
) -> DataFrame:
    """The six additive measures at a chosen grain (default: category, channel, year)."""
    out = model(spark, data_dir).query(list(dims), list(measures))
    return out.withColumns({"total_orders": F.col("total_orders").cast("bigint"),
                            "total_quantity_sold": F.col("total_quantity_sold").cast("bigint")})


MEASURES_BY_CATEGORY_CHANNEL_YEAR_SQL = METRIC_ROWS_SQL + """
SELECT product_category, is_online AS store_online, CAST(year(d) AS INTEGER) AS date_year,
       COUNT(*) AS total_orders, CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity_sold,
       SUM(gross) AS total_gross_revenue_usd, SUM(net) AS total_net_revenue_usd,
       SUM(cost) AS total_cost_of_goods_usd, SUM(gross) - SUM(cost) - SUM(vat) AS total_profit_usd
FROM m GROUP BY 1, 2, 3
"""


def volume_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per calendar year (total_orders counts lines)."""
    out = model(spark, data_dir).query(["date_year"], ["total_orders", "total_quantity_sold"])
    return out.withColumn("total_quantity_sold", F.col("total_quantity_sold").cast("bigint"))


VOLUME_BY_YEAR_SQL = METRIC_ROWS_SQL + """
SELECT CAST(year(d) AS INTEGER) AS date_year, COUNT(*) AS total_orders,
       CAST(SUM(quantity_sold) AS BIGINT) AS total_quantity_sold
FROM m GROUP BY 1
"""


def money_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, net and cost of goods per product category."""
    return model(spark, data_dir).query(
        ["product_category"], ["total_gross_revenue_usd", "total_net_revenue_usd", "total_cost_of_goods_usd"]
    )


MONEY_BY_CATEGORY_SQL = METRIC_ROWS_SQL + """
SELECT product_category, SUM(gross) AS total_gross_revenue_usd, SUM(net) AS total_net_revenue_usd,
       SUM(cost) AS total_cost_of_goods_usd
FROM m GROUP BY 1
"""


def profit_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit (gross - cost - VAT, each summed) per store city."""
    return model(spark, data_dir).query(["store_city"], ["total_profit_usd"])


PROFIT_BY_CITY_SQL = METRIC_ROWS_SQL + """
SELECT city AS store_city, SUM(gross) - SUM(cost) - SUM(vat) AS total_profit_usd FROM m GROUP BY 1
"""


def profit_by_month(spark: SparkSession, data_dir: str, year: int = 2023, fiscal: bool = True) -> DataFrame:
    """Profit per calendar month of one fiscal (June-May) or calendar year, in period order."""
    m = model(spark, data_dir)
    start, end = (date(year - 1, 6, 1), date(year, 5, 31)) if fiscal else (date(year, 1, 1), date(year, 12, 31))
    out = m.query(["date_month"], ["total_profit_usd"], where=D.days_between(start, end))
    first_month = 6 if fiscal else 1
    return out.select(
        F.lit(year).cast("int").alias("fiscal_year"),
        F.col("date_month").alias("month"),
        "total_profit_usd",
    ).orderBy(F.pmod(F.col("month") - first_month, F.lit(12)))


PROFIT_BY_MONTH_FY2023_SQL = METRIC_ROWS_SQL + """
SELECT 2023 AS fiscal_year, CAST(month(d) AS INTEGER) AS month,
       SUM(gross) - SUM(cost) - SUM(vat) AS total_profit_usd
FROM m WHERE d BETWEEN DATE '2022-06-01' AND DATE '2023-05-31'
GROUP BY 2 ORDER BY (month + 6) % 12
"""


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's gross revenue, share of the chain total and gap to the other stores' mean.

    The chain total and store count are scalar subqueries, so no window has to span all stores
    and no job runs before the result is asked for.
    """
    per = model(spark, data_dir).query(["store_key"], ["total_gross_revenue_usd"])
    all_ = per.agg(F.sum("total_gross_revenue_usd")).scalar()
    n = per.agg(F.count(F.lit(1))).scalar()
    g = F.col("total_gross_revenue_usd")
    others_mean = F.try_divide(all_ - g, n - 1)
    return per.select(
        "store_key",
        g.alias("total_gross_revenue_usd"),
        F.try_divide(g, all_).alias("share_of_total"),
        (g - others_mean).alias("gap_to_others_mean"),
    )


STORE_COMPARISON_SQL = METRIC_ROWS_SQL + """
, per AS (SELECT store_key, SUM(gross) AS g FROM m GROUP BY 1),
tot AS (SELECT SUM(g) AS a, COUNT(*) AS n FROM per)
SELECT store_key, g AS total_gross_revenue_usd, g / a AS share_of_total,
       CASE WHEN n > 1 THEN g - (a - g) / (n - 1) END AS gap_to_others_mean
FROM per, tot
"""


def top_store(spark: SparkSession, data_dir: str, fiscal_year: int = 2025, k: int = 1) -> DataFrame:
    """The k stores with the highest gross revenue in a fiscal year (ties to the smaller key)."""
    m = model(spark, data_dir)
    per = m.query(
        ["store_key"], ["total_gross_revenue_usd"],
        where=D.days_between(date(fiscal_year - 1, 6, 1), date(fiscal_year, 5, 31)),
    )
    top = per.orderBy(F.col("total_gross_revenue_usd").desc_nulls_last(), "store_key").limit(k)
    return top.select(
        "store_key", "total_gross_revenue_usd",
        F.row_number().over(
            Window.orderBy(F.col("total_gross_revenue_usd").desc_nulls_last(), "store_key")
        ).cast("int").alias("rank"),
    )


TOP_STORE_FY2025_SQL = METRIC_ROWS_SQL + """
SELECT store_key, SUM(gross) AS total_gross_revenue_usd,
       CAST(row_number() OVER (ORDER BY SUM(gross) DESC NULLS LAST, store_key) AS INTEGER) AS rank
FROM m WHERE year(d) + CASE WHEN month(d) >= 6 THEN 1 ELSE 0 END = 2025
GROUP BY store_key ORDER BY rank LIMIT 1
"""


def previous_day_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross revenue per store with the same store's value on the previous calendar day."""
    return model(spark, data_dir).previous_day(["store_key"])


DAILY_GROSS_WITH_PREVIOUS_DAY_SQL = METRIC_ROWS_SQL + """
, daily AS (SELECT store_key, d AS date, SUM(gross) AS g FROM m GROUP BY 1, 2)
SELECT a.store_key, a.date, a.g AS total_gross_revenue_usd, b.g AS total_gross_revenue_usd_previous_day
FROM daily a LEFT JOIN daily b ON a.store_key = b.store_key AND b.date = a.date - INTERVAL 1 DAY
"""


def previous_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide daily gross revenue, the previous calendar day's value and the difference.

    The window runs over daily totals (one row per calendar day), not over sales lines.
    """
    out = model(spark, data_dir).previous_day([])
    return out.withColumn(
        "total_gross_revenue_usd_previous_day_diff",
        F.col("total_gross_revenue_usd") - F.col("total_gross_revenue_usd_previous_day"),
    )


CHAIN_DAILY_GROSS_DIFF_SQL = METRIC_ROWS_SQL + """
, daily AS (SELECT d AS date, SUM(gross) AS g FROM m GROUP BY 1)
SELECT a.date, a.g AS total_gross_revenue_usd, b.g AS total_gross_revenue_usd_previous_day,
       a.g - b.g AS total_gross_revenue_usd_previous_day_diff
FROM daily a LEFT JOIN daily b ON b.date = a.date - INTERVAL 1 DAY
"""


def semiadditive_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gross per store with the previous-day value as of the month's last sales date."""
    out = model(spark, data_dir).semiadditive_last(
        ["store_key"],
        {"year": lambda d: F.year(d).cast("int"), "month": lambda d: F.month(d).cast("int")},
    )
    return out.select(
        "store_key", "year", "month", "total_gross_revenue_usd",
        "total_gross_revenue_usd_previous_day", "total_gross_revenue_usd_previous_day_diff",
    )


MONTHLY_GROSS_SEMIADDITIVE_SQL = METRIC_ROWS_SQL + """
, daily AS (SELECT store_key, d AS date, SUM(gross) AS g FROM m GROUP BY 1, 2),
prev AS (SELECT a.store_key, a.date, a.g, b.g AS p FROM daily a
         LEFT JOIN daily b ON a.store_key = b.store_key AND b.date = a.date - INTERVAL 1 DAY),
last AS (SELECT store_key, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                SUM(g) AS total, max(date) AS last_date FROM prev GROUP BY 1, 2, 3)
SELECT l.store_key, l.year, l.month, l.total AS total_gross_revenue_usd,
       p.p AS total_gross_revenue_usd_previous_day, l.total - p.p AS total_gross_revenue_usd_previous_day_diff
FROM last l JOIN prev p ON p.store_key = l.store_key AND p.date = l.last_date
"""


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's gross revenue with a compact USD display string ($1.23M)."""
    per = model(spark, data_dir).query(["store_key"], ["total_gross_revenue_usd"])
    return per.withColumn("gross_display", compact_usd("total_gross_revenue_usd"))


GROSS_DISPLAY_BY_STORE_SQL = METRIC_ROWS_SQL + """
, per AS (SELECT store_key, SUM(gross) AS t FROM m GROUP BY 1)
SELECT store_key, t AS total_gross_revenue_usd,
  CASE WHEN t IS NULL THEN NULL ELSE
    (CASE WHEN t < 0 THEN '-' ELSE '' END) || '$' ||
    CASE WHEN abs(t) >= 1e9 THEN printf('%.2f', round(abs(t) / 1e9, 2)) || 'B'
         WHEN abs(t) >= 1e6 THEN printf('%.2f', round(abs(t) / 1e6, 2)) || 'M'
         WHEN abs(t) >= 1e3 THEN printf('%.2f', round(abs(t) / 1e3, 2)) || 'K'
         ELSE printf('%.2f', round(abs(t), 2)) END END AS gross_display
FROM per
"""


#: Measures of the report, in its order.
REPORTED = [*ADDITIVE_MEASURES, "total_gross_revenue_usd_previous_day", "total_gross_revenue_usd_previous_day_diff"]


def metric_report(spark: SparkSession, data_dir: str, fiscal_year: int = 2026) -> DataFrame:
    """Eight measures of the offline stores by product category, for each day, month and the whole
    fiscal year, with the text to show for each.

    The lines are read and summed by day once; every day then counts towards its three periods.
    """
    m = model(spark, data_dir)
    rows = m.rows(["product_category"]).where(~F.col("is_online"))
    first = date(fiscal_year - 1, 6, 1)
    daily = m.daily(["product_category"], rows=rows, dates=(first, date(fiscal_year, 5, 31)))
    day = D.date_from_key("date_key")
    starts = {"day": day, "month": F.trunc(day, "month"), "fiscal_year": F.lit(first)}
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), start.alias("period_start")) for grain, start in starts.items()])
    measures = [m.resolve_measure(name) for name in REPORTED]
    totals = (
        daily.withColumn("period", F.explode(periods))
        .groupBy("product_category", "period.grain", "period.period_start")
        .agg(*[measure.expr().alias(measure.name) for measure in measures])
    )
    shown = F.array(
        *[
            F.struct(F.lit(x.name).alias("measure"), F.col(x.name).cast("double").alias("value"), x.shown().alias("display"))
            for x in measures
        ]
    )
    return totals.select("product_category", "grain", "period_start", F.inline(shown))


#: The report without its texts: sums that differ in the last digit may round to either neighbour.
METRIC_REPORT_VALUES_SQL = METRIC_ROWS_SQL + """
, daily AS (SELECT product_category, d, COUNT(*) AS orders, SUM(quantity_sold) AS quantity, SUM(gross) AS gross, SUM(net) AS net,
                   SUM(cost) AS cost, SUM(vat) AS vat
            FROM m WHERE NOT is_online AND d IS NOT NULL GROUP BY 1, 2),
looked AS (SELECT a.*, b.gross AS before FROM daily a
           LEFT JOIN daily b ON b.product_category IS NOT DISTINCT FROM a.product_category AND b.d = a.d - INTERVAL 1 DAY
           WHERE a.d BETWEEN DATE '2025-06-01' AND DATE '2026-05-31'),
periods AS (SELECT *, 'day' AS grain, d AS period_start FROM looked
            UNION ALL SELECT *, 'month', CAST(date_trunc('month', d) AS DATE) FROM looked
            UNION ALL SELECT *, 'fiscal_year', DATE '2025-06-01' FROM looked),
lasts AS (SELECT product_category, grain, period_start, max(d) AS d FROM periods GROUP BY 1, 2, 3),
totals AS (
  SELECT p.product_category, p.grain, p.period_start, SUM(orders) AS orders, SUM(quantity) AS quantity, SUM(gross) AS gross,
         SUM(net) AS net, SUM(cost) AS cost, SUM(gross) - SUM(cost) - SUM(vat) AS profit,
         max(CASE WHEN p.d = l.d THEN before END) AS before
  FROM periods p JOIN lasts l ON l.product_category IS NOT DISTINCT FROM p.product_category AND l.grain = p.grain AND l.period_start = p.period_start
  GROUP BY 1, 2, 3)
SELECT product_category, grain, period_start, unnest([
  {'measure': 'total_orders', 'value': CAST(orders AS DOUBLE)},
  {'measure': 'total_quantity_sold', 'value': CAST(quantity AS DOUBLE)},
  {'measure': 'total_gross_revenue_usd', 'value': gross},
  {'measure': 'total_net_revenue_usd', 'value': net},
  {'measure': 'total_cost_of_goods_usd', 'value': cost},
  {'measure': 'total_profit_usd', 'value': profit},
  {'measure': 'total_gross_revenue_usd_previous_day', 'value': before},
  {'measure': 'total_gross_revenue_usd_previous_day_diff', 'value': gross - before}
], recursive := true) FROM totals
"""


def loyalty_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and gross revenue by fiscal year and customer loyalty segment (null segment kept)."""
    out = model(spark, data_dir).query(
        ["fiscal_year", "customer_loyalty_segment"], ["total_orders", "total_gross_revenue_usd"]
    )
    return out.select(
        "fiscal_year", F.col("customer_loyalty_segment").alias("loyalty_segment"),
        "total_orders", "total_gross_revenue_usd",
    )


REVENUE_BY_FISCAL_YEAR_AND_SEGMENT_SQL = METRIC_ROWS_SQL + """
, cust AS (
  SELECT store_key * 100000 + i AS customer_key,
         CASE WHEN i <= 80 THEN 'Loyalist' WHEN i <= 500 THEN 'Regular' ELSE 'Occasional' END AS seg
  FROM (SELECT DISTINCT store_key FROM dim_store), range(1, 2001) r(i))
SELECT CAST(year(d) + CASE WHEN month(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       c.seg AS loyalty_segment, COUNT(*) AS total_orders, SUM(gross) AS total_gross_revenue_usd
FROM m LEFT JOIN cust c ON c.customer_key = m.customer_key
GROUP BY 1, 2
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gold line with customer, product, store and date attributes (customer left-joined)."""
    m = model(spark, data_dir)
    rows = m.rows(["customer_location"])
    d = D.date_from_key("date_key")
    return rows.select(
        "date_key", "store_key", "product_key", "customer_key", "quantity_sold", "gross_revenue_usd",
        F.col("customer_city").alias("customer_location"),
        "customer_loyalty_segment", "customer_channel_preference",
        "product_name", "product_category", "product_subcategory", "store_name", "store_type",
        F.col("city").alias("store_city"), F.col("is_online").alias("store_online"),
        F.col("latitude").alias("store_latitude"), F.col("longitude").alias("store_longitude"),
        d.alias("date"), D.iso_weekday(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("date_day"), F.month(d).cast("int").alias("date_month"),
        F.year(d).cast("int").alias("date_year"), D.season(d).alias("date_season"),
    )


STAR_JOIN_SQL = METRIC_ROWS_SQL + """
, st AS (SELECT store_key, bool_or(is_online) AS online, min(city) AS city FROM dim_store GROUP BY 1),
cust AS (
  SELECT store_key * 100000 + i AS customer_key,
         CASE WHEN online THEN 'Various / Online' ELSE city END AS loc,
         CASE WHEN i <= 80 THEN 'Loyalist' WHEN i <= 500 THEN 'Regular' ELSE 'Occasional' END AS seg,
         CASE WHEN online THEN 'Online' ELSE 'In-store' END AS chan
  FROM st, range(1, 2001) r(i))
SELECT m.date_key, m.store_key, m.product_key, m.customer_key, m.quantity_sold, m.gross AS gross_revenue_usd,
       c.loc AS customer_location, c.seg AS customer_loyalty_segment, c.chan AS customer_channel_preference,
       product_name, product_category, product_subcategory, store_name, store_type,
       m.city AS store_city, is_online AS store_online, latitude AS store_latitude, longitude AS store_longitude,
       d AS date, CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS date_day,
       CAST(month(d) AS INTEGER) AS date_month, CAST(year(d) AS INTEGER) AS date_year,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'winter' WHEN month(d) IN (3, 4, 5) THEN 'spring'
            WHEN month(d) IN (6, 7, 8) THEN 'summer' WHEN month(d) IS NOT NULL THEN 'autumn' END AS date_season
FROM m LEFT JOIN cust c ON c.customer_key = m.customer_key
"""


# --------------------------------------------------------------------------------------
# Dimensions, keys and row-level steps.

def fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal year of every distinct valid sales date key."""
    f = Tables(spark, data_dir).fact_sales_raw
    d = D.date_from_key("date_key")
    return (
        f.select("date_key").distinct().select("date_key", d.alias("date"))
        .where(F.col("date").isNotNull()).withColumn("fiscal_year", D.fiscal_year("date"))
    )


FISCAL_YEAR_OF_DATES_SQL = """
SELECT date_key, d AS date, CAST(year(d) + CASE WHEN month(d) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT date_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact_sales_raw)
WHERE d IS NOT NULL
"""


def active_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines dated within one of their store's opening-closing ranges."""
    from roastery.operators.series import within_active_range

    t = Tables(spark, data_dir)
    f = t.fact_sales_raw
    return within_active_range(f, t.dim_store, D.date_from_key("date_key")).select(*f.columns)


LINES_IN_ACTIVE_RANGE_SQL = """
WITH r AS (SELECT store_key, try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE AS s,
                  try_strptime(NULLIF(trim(close_date), ''), '%Y-%m-%d')::DATE AS e FROM dim_store)
SELECT * FROM fact_sales_raw f
WHERE EXISTS (SELECT 1 FROM r WHERE r.store_key = f.store_key
  AND (r.s IS NULL OR CAST(try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) >= r.s)
  AND (r.e IS NULL OR CAST(try_strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) <= r.e))
"""


def date_spine(spark: SparkSession, data_dir: str, open_end: str = "2026-12-31") -> DataFrame:
    """One row per day of each distinct store range (open stores run to ``open_end``)."""
    return star.date_spine(Tables(spark, data_dir).dim_store, open_end)


STORE_DATE_SPINE_SQL = """
WITH r AS (SELECT DISTINCT store_key, try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE AS s,
                  COALESCE(try_strptime(NULLIF(trim(close_date), ''), '%Y-%m-%d')::DATE, DATE '2026-12-31') AS e
           FROM dim_store)
SELECT store_key, s AS start_date, e AS end_date, CAST(g.d AS DATE) AS date
FROM r, LATERAL (SELECT unnest(generate_series(r.s, r.e, INTERVAL 1 DAY)) AS d) g
WHERE r.s IS NOT NULL AND r.s <= r.e
"""


def customer_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """2,000 customers per store with segment, channel, home-barista flag and city."""
    return star.customer_dimension(Tables(spark, data_dir).dim_store)


CUSTOMER_DIMENSION_SQL = """
WITH st AS (SELECT store_key, bool_or(is_online) AS online, min(city) AS city FROM dim_store GROUP BY 1)
SELECT store_key * 100000 + i AS customer_key,
       CASE WHEN i <= 80 THEN 'Loyalist' WHEN i <= 500 THEN 'Regular' ELSE 'Occasional' END AS loyalty_segment,
       CASE WHEN online THEN 'Online' ELSE 'In-store' END AS channel_preference,
       (online OR i <= 150) AS is_home_barista,
       CASE WHEN online THEN 'Various / Online' ELSE city END AS city
FROM st, range(1, 2001) r(i)
"""


def date_dimension_build(spark: SparkSession, data_dir: str, start: str = "2010-01-01") -> DataFrame:
    """One row per day from ``start`` to 31 December of the latest sales year."""
    t = Tables(spark, data_dir)
    end = t.fact_sales_raw.agg(
        F.make_date(F.year(D.date_from_key(F.max("date_key"))), F.lit(12), F.lit(31)).alias("end_date")
    )
    return star.date_dimension(spark, start, end, t.holidays)


DATE_DIMENSION_SQL = """
WITH b AS (SELECT make_date(year(max(CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE))), 12, 31) AS e
           FROM fact_sales_raw),
days AS (SELECT CAST(unnest(generate_series(DATE '2010-01-01', (SELECT e FROM b), INTERVAL 1 DAY)) AS DATE) AS d),
h AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS calendar_week,
       CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name, isodow(d) >= 6 AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'winter' WHEN month(d) IN (3, 4, 5) THEN 'spring'
            WHEN month(d) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       h.holiday_date IS NOT NULL AS is_public_holiday
FROM days LEFT JOIN h ON h.holiday_date = d
"""


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and product keys held by more than one row, with their distinct versions."""
    t = Tables(spark, data_dir)
    return star.dimension_key_check({"dim_store": (t.dim_store, "store_key"), "dim_product": (t.dim_product, "product_key")})


DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'dim_store' AS table_name, store_key AS key_value, COUNT(*) AS row_count,
       COUNT(DISTINCT (store_key, store_name, store_type, city, neighborhood_or_channel, open_date, close_date,
             is_online, store_area_sqm, seating_capacity, num_employees, store_manager, tax_rate, country_name,
             country_iso2, country_iso3, state_province, state_iso2, county_district, postal_code, latitude,
             longitude)) AS distinct_versions
FROM dim_store GROUP BY store_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_product', product_key, COUNT(*),
       COUNT(DISTINCT (product_key, product_name, product_category, product_subcategory, is_beans,
             available_in_store, available_online, list_price_usd, cost_of_goods_usd))
FROM dim_product GROUP BY product_key HAVING COUNT(*) > 1
"""


def drop_helpers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines without the generator's leftover helper columns."""
    return star.drop_helpers(Tables(spark, data_dir).fact_sales_raw)


RAW_LINES_WITHOUT_HELPERS_SQL = """
SELECT date_key, store_key, product_key, customer_key, quantity_sold, landed_at FROM fact_sales_raw
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold fact rows and raw sales lines in one bag, columns matched by name."""
    t = Tables(spark, data_dir)
    gold = star.gold_fact(t.fact_sales_raw, t.dim_product, t.dim_store)
    return star.union_by_name(gold, t.fact_sales_raw)


GOLD_AND_RAW_UNION_SQL = METRIC_ROWS_SQL + """
SELECT date_key, store_key, product_key, customer_key, quantity_sold, gross AS gross_revenue_usd,
       net AS net_revenue_usd, vat AS vat_usd, cost AS cost_of_goods_usd,
       CAST(NULL AS DOUBLE) AS launch_ramp_factor, CAST(NULL AS INTEGER) AS txn_seq,
       CAST(NULL AS TIMESTAMPTZ) AS landed_at FROM m
UNION ALL
SELECT date_key, store_key, product_key, customer_key, quantity_sold, NULL, NULL, NULL, NULL,
       launch_ramp_factor, txn_seq, landed_at FROM fact_sales_raw
"""


def expand_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit sold, with a 1-based unit index."""
    f = Tables(spark, data_dir).fact_sales_raw
    return star.expand_by_count(
        f.select("date_key", "store_key", "product_key", "customer_key", "txn_seq", "quantity_sold"), "quantity_sold"
    ).drop("quantity_sold").withColumn("unit_index", F.col("unit_index").cast("int"))


UNITS_SQL = """
SELECT date_key, store_key, product_key, customer_key, txn_seq, CAST(unnest(range(1, quantity_sold + 1)) AS INTEGER) AS unit_index
FROM fact_sales_raw WHERE quantity_sold >= 1
"""


def patch_order() -> list:
    """The fixed line order of the defect plant: landing time, then the line's keys."""
    return [
        F.col("landed_at").asc(), F.col("store_key").asc(), F.col("date_key").asc(), F.col("txn_seq").asc(),
        F.col("product_key").asc(), F.col("customer_key").asc_nulls_first(), F.col("quantity_sold").asc(),
        F.col("launch_ramp_factor").asc_nulls_first(),
    ]


def patch_first_n(spark: SparkSession, data_dir: str, n: int = 20, value: int = -1) -> DataFrame:
    """Plant known defects: quantity -1 on the first ``n`` lines in a fixed order."""
    f = Tables(spark, data_dir).fact_sales_raw
    return star.patch_first_n(f, patch_order(), "quantity_sold", value, n)


PATCHED_LINES_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY landed_at, store_key, date_key, txn_seq, product_key,
            customer_key NULLS FIRST, quantity_sold, launch_ramp_factor NULLS FIRST) AS rn FROM fact_sales_raw)
SELECT date_key, store_key, product_key, customer_key,
       CASE WHEN rn <= 20 THEN -1 ELSE quantity_sold END AS quantity_sold, launch_ramp_factor, txn_seq, landed_at
FROM o
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per store and month, with the exact line count.

    A sketch such as HyperLogLog cannot promise a bounded error on every group (small
    groups were off by more than 5%), and customer keys are bounded per store, so the
    count is taken exactly in two aggregation levels: lines collapse to one row per
    (store, month, customer) with map-side partial aggregation, then rows are counted per
    (store, month). Neither level collects a group into one task.
    """
    f = Tables(spark, data_dir).fact_sales_raw
    d = D.date_from_key("date_key")
    keys = [F.col("store_key"), F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")]
    per_customer = f.groupBy(*keys, "customer_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_customer.groupBy("store_key", "year", "month").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count("customer_key").cast("double").alias("approx_customers"),
    )
