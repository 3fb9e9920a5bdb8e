"""Jobs for store management and finance: growth, recovery, month close, customers, demand plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.operators import revenue, series
from roastery.plans.sales import CUSTOMER_DIMENSION_SQL, METRIC_ROWS_SQL, STORE_DATE_SPINE_SQL, model
from roastery.plans.series import DAILY_SERIES_SQL, uniform_draw_sql
from roastery.session import new_run_dir
from roastery.sources import writers
from roastery.sources.tables import Tables

#: Revenue per store and month, and the months in which a store was open on every day.
STORE_MONTHS_SQL = METRIC_ROWS_SQL + f"""
, rev AS (SELECT store_key, CAST(date_trunc('month', d) AS DATE) AS month, SUM(gross) AS revenue FROM m WHERE d IS NOT NULL GROUP BY 1, 2),
full_months AS (SELECT store_key, CAST(date_trunc('month', date) AS DATE) AS month FROM ({STORE_DATE_SPINE_SQL})
                GROUP BY 1, 2 HAVING COUNT(DISTINCT date) = day(last_day(min(date))))
"""


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like-for-like growth: revenue of stores open in both years against the same month a year before."""
    return revenue.same_store_growth(model(spark, data_dir).rows(), Tables(spark, data_dir).dim_store)


SAME_STORE_GROWTH_SQL = STORE_MONTHS_SQL + """
, t AS (SELECT a.month, COUNT(*) AS comparable_stores, COALESCE(SUM(r.revenue), 0) AS now, COALESCE(SUM(p.revenue), 0) AS before
        FROM full_months a JOIN full_months b ON b.store_key = a.store_key AND b.month = a.month - INTERVAL 1 YEAR
        LEFT JOIN rev r ON r.store_key = a.store_key AND r.month = a.month
        LEFT JOIN rev p ON p.store_key = a.store_key AND p.month = b.month GROUP BY 1)
SELECT month, comparable_stores, now, before, 100 * (now / NULLIF(before, 0) - 1) FROM t
"""


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 2020 to 2022 cost each store, its worst month, and when revenue was back."""
    return revenue.disruption_impact(model(spark, data_dir).rows(), Tables(spark, data_dir).dim_store)


DISRUPTION_IMPACT_SQL = STORE_MONTHS_SQL + """
, cents AS (SELECT store_key, month, round(revenue, 2) AS revenue FROM rev),
base AS (SELECT store_key, month(month) AS nth, revenue AS baseline FROM cents
         WHERE month BETWEEN DATE '2019-03-01' AND DATE '2020-02-01' AND revenue > 0 AND store_key IN (
           SELECT store_key FROM full_months WHERE month BETWEEN DATE '2019-03-01' AND DATE '2020-02-01' GROUP BY 1 HAVING COUNT(*) = 12)),
months AS (SELECT CAST(unnest(generate_series(DATE '2020-03-01', DATE '2030-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
cells AS (SELECT b.store_key, m.month, baseline, COALESCE(revenue, 0) AS revenue FROM base b JOIN months m ON month(m.month) = nth
          LEFT JOIN cents c ON c.store_key = b.store_key AND c.month = m.month),
worst AS (SELECT store_key, SUM(baseline) AS baseline_usd, SUM(revenue) AS actual_usd,
                 min(struct_pack(r := round(revenue / baseline, 6), m := month)) AS low
          FROM cells WHERE month <= DATE '2022-12-01' GROUP BY 1)
SELECT store_key, baseline_usd, actual_usd, low.m, low.r,
       (SELECT min(month) FROM cells c WHERE c.store_key = w.store_key AND c.month > w.low.m AND c.revenue >= c.baseline)
FROM worst w
"""


def month_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each month's revenue was 1, 7, 30 and 60 days after its end."""
    return revenue.month_close(model(spark, data_dir).rows())


MONTH_CLOSE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE) AS month,
                  list_price_usd * quantity_sold AS gross, timezone('UTC', landed_at) AS landed
           FROM fact_sales_raw JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)),
c AS (SELECT *, landed < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) + to_days(n) AS known
      FROM m, (VALUES (1), (7), (30), (60)) v(n) WHERE month IS NOT NULL)
SELECT month, n AS days_after, COALESCE(SUM(gross) FILTER (WHERE known), 0), COALESCE(SUM(gross), 0),
       COALESCE(SUM(gross) FILTER (WHERE known), 0) / NULLIF(SUM(gross), 0), COUNT(*) FILTER (WHERE NOT known)
FROM c GROUP BY 1, 2
"""


def gold_fact_unduplicated(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store a gold fact without double counting (in ``target``, else in a fresh folder) and compare its
    monthly sums with those of the usual one."""
    t = Tables(spark, data_dir)
    path = target or f"{new_run_dir(spark, 'gold_fact_unduplicated')}/gold/fact_sales_clean"
    clean = revenue.clean_gold_fact(t.fact_sales_raw, t.dim_product, t.dim_store)
    stored = writers.clustered_write(clean, path, ["store_key", "date_key"])
    return revenue.inflation_by_month(model(spark, data_dir).rows(), stored)


INFLATION_BY_MONTH_SQL = METRIC_ROWS_SQL + """
, p AS (SELECT * FROM dim_product QUALIFY row_number() OVER (PARTITION BY product_key
          ORDER BY list_price_usd DESC NULLS LAST, cost_of_goods_usd DESC NULLS LAST) = 1),
s AS (SELECT store_key, max(tax_rate) AS tax FROM dim_store GROUP BY 1),
clean AS (SELECT CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d, list_price_usd * quantity_sold AS gross,
                 tax * (list_price_usd * quantity_sold) AS vat, cost_of_goods_usd * quantity_sold AS cost
          FROM (SELECT DISTINCT * FROM fact_sales_raw) JOIN p USING (product_key) JOIN s USING (store_key)),
a AS (SELECT date_trunc('month', d) AS month, COUNT(*) AS n, SUM(gross) AS gross, SUM(gross) - SUM(cost) - SUM(vat) AS profit
      FROM m WHERE d IS NOT NULL GROUP BY 1),
b AS (SELECT date_trunc('month', d) AS month, COUNT(*) AS n, SUM(gross) AS gross, SUM(gross) - SUM(cost) - SUM(vat) AS profit
      FROM clean WHERE d IS NOT NULL GROUP BY 1)
SELECT CAST(month AS DATE), a.n, b.n, a.gross, b.gross, a.profit, b.profit FROM a FULL JOIN b USING (month)
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month and loyalty segment buy again in every later month."""
    t = Tables(spark, data_dir)
    return revenue.customer_retention(t.fact_sales_raw, t.dim_store)


CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_key, loyalty_segment, CAST(date_trunc('month', try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM fact_sales_raw JOIN ({CUSTOMER_DIMENSION_SQL}) USING (customer_key)
  WHERE quantity_sold > 0 AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
first AS (SELECT customer_key, min(month) AS cohort FROM bought GROUP BY 1),
active AS (SELECT cohort, loyalty_segment, datediff('month', cohort, month) AS since, COUNT(*) AS n FROM bought JOIN first USING (customer_key) GROUP BY 1, 2, 3),
grid AS (SELECT cohort, loyalty_segment, n AS customers,
                unnest(range(0, datediff('month', cohort, (SELECT max(month) FROM bought)) + 1)) AS since FROM active WHERE since = 0)
SELECT cohort, loyalty_segment, CAST(since AS INTEGER), customers, COALESCE(n, 0), COALESCE(n, 0) / customers
FROM grid LEFT JOIN active USING (cohort, loyalty_segment, since)
"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with the lift over chance."""
    t = Tables(spark, data_dir)
    return revenue.product_affinity(t.fact_sales_raw, t.dim_product, t.dim_store)


PRODUCT_AFFINITY_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_key, product_key FROM fact_sales_raw SEMI JOIN ({CUSTOMER_DIMENSION_SQL}) USING (customer_key)
                WHERE quantity_sold > 0 AND product_key IN (SELECT product_key FROM dim_product)),
own AS (SELECT product_key, COUNT(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_key AS a, b.product_key AS b, COUNT(*) AS n FROM bought a JOIN bought b USING (customer_key)
          WHERE a.product_key < b.product_key GROUP BY 1, 2)
SELECT a, b, x.n, y.n, p.n, p.n * (SELECT COUNT(DISTINCT customer_key) FROM bought) / (x.n * y.n)
FROM pairs p JOIN own x ON x.product_key = a JOIN own y ON y.product_key = b
"""


def loyalty_review(spark: SparkSession, data_dir: str, fiscal_year: int = 2026) -> DataFrame:
    """Which customers should move to another loyalty segment by what they spent in a fiscal year."""
    return revenue.loyalty_review(model(spark, data_dir).rows(), Tables(spark, data_dir).dim_store, fiscal_year)


LOYALTY_REVIEW_SQL = METRIC_ROWS_SQL + f"""
, spent AS (SELECT customer_key, round(SUM(gross), 2) AS spend FROM m WHERE d BETWEEN DATE '2025-06-01' AND DATE '2026-05-31' GROUP BY 1),
c AS (SELECT customer_key, loyalty_segment AS seg, COALESCE(spend, 0) AS spend FROM ({CUSTOMER_DIMENSION_SQL}) LEFT JOIN spent USING (customer_key)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key // 100000 ORDER BY spend DESC, customer_key) AS rank FROM c),
e AS (SELECT *, CASE WHEN spend <= 0 OR rank > 500 THEN 'Occasional' WHEN rank > 80 THEN 'Regular' ELSE 'Loyalist' END AS earned,
             ['Occasional', 'Regular', 'Loyalist'] AS o FROM r)
SELECT customer_key, seg, spend, earned,
       CASE WHEN list_position(o, earned) > list_position(o, seg) THEN 'up' WHEN earned = seg THEN 'same' ELSE 'down' END FROM e
"""


#: What-if parameters of three kinds of stores; a store's kind is its key modulo 3.
DEMAND_PARAMETERS = [
    {
        "weekday_weights": (0.95, 0.98, 1.02, 1.08, 1.18, 1.30, 1.25), "season_weights": (0.95, 1.00, 1.10, 0.98), "monthly_growth_pct": 0.8,
        "shock_start": "2021-01-15", "shock_depth": -0.10, "shock_sigma": 300.0, "ramp_months": 6, "noise_stddev": 0.05,
    },
    {
        "weekday_weights": (0.95, 1.05, 1.10, 1.10, 1.15, 1.10, 1.00), "season_weights": (0.95, 1.00, 1.10, 0.98), "monthly_growth_pct": 0.2,
        "shock_start": "2020-03-01", "shock_depth": 0.85, "shock_sigma": 120.0, "ramp_months": 0, "noise_stddev": 0.04,
    },
    {
        "weekday_weights": (1.00, 1.10, 1.15, 1.15, 1.08, 0.80, 0.75), "season_weights": (1.05, 1.00, 0.90, 1.00), "monthly_growth_pct": 0.3,
        "shock_start": "2020-03-01", "shock_depth": 0.85, "shock_sigma": 120.0, "ramp_months": 0, "noise_stddev": 0.05,
    },
]


def demand_parameters(store: DataFrame) -> DataFrame:
    """One row of what-if parameters per store; the noise is seeded by the store's key."""
    kind = F.element_at(F.array(*[series.parameter_row(p | {"shock_rate": 0.0}) for p in DEMAND_PARAMETERS]), (F.col("store_key") % 3 + 1).cast("int"))
    return store.select("store_key").distinct().select("store_key", kind.alias("p"), F.col("store_key").alias("noise_seed")).select("store_key", "noise_seed", "p.*")


def store_demand_plan(spark: SparkSession, data_dir: str, volume_scale: float = 0.9) -> DataFrame:
    """Each store's planned monthly demand under its own parameters, which are stored as a table first."""
    t = Tables(spark, data_dir)
    params = writers.materialize(demand_parameters(t.dim_store), f"{new_run_dir(spark, 'store_demand_plan')}/store_parameters")
    days = series.adjust_series(series.daily_series(t.fact_sales_raw), t.dim_store, t.holidays, params)
    return days.groupBy("store_key", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("quantity").cast("bigint").alias("actual_quantity"),
        F.sum(F.col("quantity") * volume_scale * F.col("total_factor")).alias("planned_quantity"),
    )


STORE_DEMAND_PLAN_SQL = DAILY_SERIES_SQL + f"""
, st AS (SELECT store_key, list(DISTINCT struct_pack(s := try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE,
                                                     e := try_strptime(NULLIF(trim(close_date), ''), '%Y-%m-%d')::DATE)) AS ranges,
                min(try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE) AS opening FROM dim_store GROUP BY 1),
p(kind, weekdays, seasons, growth, shock, depth, sigma, ramp, noise) AS (VALUES
  (0, [0.95, 0.98, 1.02, 1.08, 1.18, 1.30, 1.25], [0.95, 1.00, 1.10, 0.98], 0.8, DATE '2021-01-15', -0.10, 300.0, 6, 0.05),
  (1, [0.95, 1.05, 1.10, 1.10, 1.15, 1.10, 1.00], [0.95, 1.00, 1.10, 0.98], 0.2, DATE '2020-03-01', 0.85, 120.0, 0, 0.04),
  (2, [1.00, 1.10, 1.15, 1.15, 1.08, 0.80, 0.75], [1.05, 1.00, 0.90, 1.00], 0.3, DATE '2020-03-01', 0.85, 120.0, 0, 0.05)),
d AS (SELECT s.*, p.*, CAST(date - shock AS DOUBLE) AS t, (year(date) - 2010) * 12 + month(date) - 1 AS months,
             (year(date) - year(opening)) * 12 + month(date) - month(opening) AS since_opening,
             sqrt(-2 * ln(greatest({uniform_draw_sql('store_key', 'store_key', 'date')}, 1e-10)))
               * cos(2 * pi() * {uniform_draw_sql('store_key + 7919', 'store_key', 'date')}) AS z
      FROM s JOIN st USING (store_key) JOIN p ON kind = store_key % 3
      WHERE len(list_filter(ranges, lambda r: (r.s IS NULL OR date >= r.s) AND (r.e IS NULL OR date <= r.e))) > 0),
f AS (SELECT *, CASE WHEN date IN (SELECT holiday_date FROM holidays) THEN 0 ELSE 1 END
        * CAST(weekdays[isodow(date)] AS DOUBLE) * CAST(seasons[(month(date) % 12) // 3 + 1] AS DOUBLE)
        * CASE WHEN months < 0 THEN 1 ELSE pow(1 + growth / 100.0, months) END
        * CASE WHEN t < 0 THEN 1 ELSE least(greatest(1 - depth * exp(-(t * t) / (2 * sigma * sigma)), 0.1), 1.2) END
        * CASE WHEN ramp = 0 OR since_opening IS NULL OR since_opening < 0 THEN 1 ELSE least((since_opening + 1) / ramp, 1) END
        * least(greatest(1 + noise * z, 0.1), 2.0) AS total FROM d)
SELECT store_key, CAST(date_trunc('month', date) AS DATE), COUNT(*), CAST(SUM(quantity) AS BIGINT), SUM(quantity * 0.9 * total) FROM f GROUP BY 1, 2
"""
