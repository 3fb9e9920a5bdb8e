"""Daily-series jobs: calendar features, what-if factors, keyed draws and imputation.

Each job reads the stored tables of a data folder. The daily series is one partial
aggregation of the sales lines per (store_key, date); the factors are column
expressions on it, so a job is one aggregation plus one fused projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.functions import factors as X
from roastery.functions.draws import keyed_normal, keyed_uniform
from roastery.operators import assign, forecast, series
from roastery.operators.star import date_spine
from roastery.sources.tables import Tables


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_series(Tables(spark, data_dir).fact_sales_raw)


#: DuckDB building blocks for the oracles.
DAILY_SERIES_SQL = """
WITH s AS (
  SELECT store_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
         CAST(SUM(quantity_sold) AS BIGINT) AS quantity
  FROM fact_sales_raw GROUP BY 1, 2)
"""


def uniform_draw_sql(seed: int | str, *ids: str) -> str:
    """DuckDB text of the keyed uniform draw over the given seed and id expressions."""
    parts = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '\\N')" for c in ids)
    return f"(CAST(('0x' || substr(md5(concat_ws('|', {parts}, {seed})), 1, 8)) AS UBIGINT) / 4294967296.0)"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields, months since 2010-01 and progress through the 2020-2022 disruption."""
    return series.add_calendar_features(_series(spark, data_dir))


CALENDAR_FEATURES_SQL = DAILY_SERIES_SQL + """
SELECT store_key, date, quantity, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
            WHEN month(date) IN (6, 7, 8) THEN 'summer' WHEN month(date) IS NOT NULL THEN 'autumn' END AS season,
       CAST((year(date) - 2010) * 12 + month(date) - 1 AS INTEGER) AS months_since_start,
       CAST(CASE WHEN date >= DATE '2020-03-01' THEN date - DATE '2020-03-01' END AS INTEGER) AS days_since_event,
       CASE WHEN date >= DATE '2020-03-01' THEN (date - DATE '2020-03-01') / (DATE '2022-12-31' - DATE '2020-03-01') END
         AS event_progress
FROM s
"""


def holiday_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag and a zero demand factor on holidays."""
    t = Tables(spark, data_dir)
    s = series.with_holiday_flag(series.daily_series(t.fact_sales_raw), t.holidays)
    return s.withColumn("holiday_factor", X.holiday_factor("is_holiday"))


HOLIDAY_FACTOR_SQL = DAILY_SERIES_SQL + """
SELECT store_key, date, quantity, h.holiday_date IS NOT NULL AS is_holiday,
       CASE WHEN h.holiday_date IS NOT NULL THEN 0.0 ELSE 1.0 END AS holiday_factor
FROM s LEFT JOIN (SELECT DISTINCT holiday_date FROM holidays) h ON h.holiday_date = s.date
"""


def weekday_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday weight of each series day."""
    return _series(spark, data_dir).withColumn("day_of_week_factor", X.weekday_factor("date"))


WEEKDAY_FACTOR_SQL = DAILY_SERIES_SQL + """
SELECT store_key, date, quantity, [0.95, 1.00, 1.05, 1.05, 1.10, 1.20, 1.10][isodow(date)] AS day_of_week_factor FROM s
"""


def season_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season weight of each series day."""
    return _series(spark, data_dir).withColumn("seasonality_factor", X.season_factor("date"))


SEASON_FACTOR_SQL = DAILY_SERIES_SQL + """
SELECT store_key, date, quantity,
       CASE WHEN month(date) IN (12, 1, 2) THEN 0.95 WHEN month(date) IN (3, 4, 5) THEN 1.00
            WHEN month(date) IN (6, 7, 8) THEN 1.10 WHEN month(date) IS NOT NULL THEN 0.98 END AS seasonality_factor
FROM s
"""


def growth_factor(spark: SparkSession, data_dir: str, monthly_growth_pct: float = 0.2, start: str = "2010-01-01") -> DataFrame:
    """Compound monthly growth from a global start month."""
    return _series(spark, data_dir).withColumn("growth_factor", X.growth_factor("date", monthly_growth_pct, start))


GROWTH_FACTOR_SQL = DAILY_SERIES_SQL + """
SELECT store_key, date, quantity,
       CASE WHEN (year(date) - 2010) * 12 + month(date) - 1 < 0 THEN 1.0
            ELSE pow(1.002, (year(date) - 2010) * 12 + month(date) - 1) END AS growth_factor
FROM s
"""


def shock_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruption factor: drop at 2020-03-01, Gaussian recovery, exponential return from 2023-06-01."""
    return _series(spark, data_dir).withColumn("shock_factor", X.shock_factor("date"))


SHOCK_FACTOR_SQL = DAILY_SERIES_SQL + """
, t AS (SELECT *, CAST(date - DATE '2020-03-01' AS DOUBLE) AS tt, greatest(date - DATE '2023-06-01', 0) AS r FROM s)
SELECT store_key, date, quantity,
  CASE WHEN tt < 0 THEN 1.0 ELSE
    least(greatest(1 - 0.8 * exp(-(tt * tt) / (2 * 100.0 * 100.0)) + 0.8 * (1 - exp(-0.003 * r)), 0.1), 1.2) END AS shock_factor
FROM t
"""


def ramp_factor(spark: SparkSession, data_dir: str, ramp_months: int = 6) -> DataFrame:
    """Launch ramp from each store's earliest valid opening date."""
    t = Tables(spark, data_dir)
    opening = series.store_profile(t.dim_store).select("store_key", "opening")
    s = series.daily_series(t.fact_sales_raw).join(opening, "store_key", "left")
    return s.withColumn("launch_ramp_factor", X.ramp_factor("date", "opening", ramp_months)).drop("opening")


RAMP_FACTOR_SQL = DAILY_SERIES_SQL + """
, o AS (SELECT store_key, min(try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE) AS opening FROM dim_store GROUP BY 1),
m AS (SELECT s.*, (year(date) - year(opening)) * 12 + month(date) - month(opening) AS mm FROM s LEFT JOIN o USING (store_key))
SELECT store_key, date, quantity,
       CASE WHEN mm IS NULL OR mm < 0 THEN 1.0 ELSE least((mm + 1) / 6.0, 1.0) END AS launch_ramp_factor
FROM m
"""


def noise_factor(spark: SparkSession, data_dir: str, stddev: float = 0.05, seed: int = 1) -> DataFrame:
    """Reproducible jitter factor per store and day."""
    return _series(spark, data_dir).withColumn("random_factor", X.noise_factor("store_key", "date", stddev=stddev, seed=seed))


NOISE_FACTOR_SQL = DAILY_SERIES_SQL + f"""
, z AS (SELECT *, sqrt(-2 * ln(greatest({uniform_draw_sql(1, 'store_key', 'date')}, 1e-10))) * cos(2 * pi() * {uniform_draw_sql(7920, 'store_key', 'date')}) AS z FROM s)
SELECT store_key, date, quantity, least(greatest(1 + 0.05 * z, 0.1), 2.0) AS random_factor FROM z
"""


def combine_factors(spark: SparkSession, data_dir: str, volume_scale: float = 0.9) -> DataFrame:
    """Product of weekday, season, growth, shock and holiday factors, and the what-if volume."""
    t = Tables(spark, data_dir)
    s = series.with_holiday_flag(series.daily_series(t.fact_sales_raw), t.holidays)
    names = ["day_of_week_factor", "seasonality_factor", "growth_factor", "shock_factor", "holiday_factor"]
    s = s.withColumns(
        {
            "day_of_week_factor": X.weekday_factor("date"),
            "seasonality_factor": X.season_factor("date"),
            "growth_factor": X.growth_factor("date"),
            "shock_factor": X.shock_factor("date"),
            "holiday_factor": X.holiday_factor("is_holiday"),
        }
    )
    total = X.combine(names)
    return s.select(
        "store_key", "date", "quantity", total.alias("total_factor"),
        X.truncated_volume("quantity", total, volume_scale).alias("simulated_volume"),
    )


def adjust_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if adjustment of every store's series with each store's own opening date."""
    t = Tables(spark, data_dir)
    out = series.adjust_series(series.daily_series(t.fact_sales_raw), t.dim_store, t.holidays)
    return out.select("store_key", "date", "quantity", "total_factor", "adjusted_quantity")


def daily_store_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily quantity and line count per store over its active ranges, zero-filled."""
    t = Tables(spark, data_dir)
    return series.dense_daily_series(t.fact_sales_raw, date_spine(t.dim_store))


DENSE_DAILY_SERIES_SQL = """
WITH r AS (SELECT DISTINCT store_key, try_strptime(NULLIF(trim(open_date), ''), '%Y-%m-%d')::DATE AS s,
                  COALESCE(try_strptime(NULLIF(trim(close_date), ''), '%Y-%m-%d')::DATE, DATE '2026-12-31') AS e
           FROM dim_store),
days AS (SELECT DISTINCT store_key, CAST(g.d AS DATE) AS date
         FROM r, LATERAL (SELECT unnest(generate_series(r.s, r.e, INTERVAL 1 DAY)) AS d) g
         WHERE r.s IS NOT NULL AND r.s <= r.e),
f AS (SELECT store_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
             SUM(quantity_sold) AS q, COUNT(*) AS n FROM fact_sales_raw GROUP BY 1, 2)
SELECT days.store_key, days.date, CAST(COALESCE(q, 0) AS BIGINT) AS quantity, CAST(COALESCE(n, 0) AS BIGINT) AS line_count
FROM days LEFT JOIN f ON f.store_key = days.store_key AND f.date = days.date
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weekday demand index per store."""
    return series.weekday_profile(_series(spark, data_dir))


WEEKDAY_PROFILE_SQL = DAILY_SERIES_SQL + """
, per AS (SELECT store_key, CAST(isodow(date) AS INTEGER) AS day_of_week, COUNT(*) AS days, AVG(quantity) AS mean_quantity
          FROM s GROUP BY 1, 2),
tot AS (SELECT store_key, AVG(quantity) AS m FROM s GROUP BY 1)
SELECT per.store_key, day_of_week, days, mean_quantity, CASE WHEN m <> 0 THEN mean_quantity / m END AS weekday_index
FROM per JOIN tot USING (store_key)
"""


def volume_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily quantity forecast per store for the 28 days after the data ends."""
    t = Tables(spark, data_dir)
    dense = series.dense_daily_series(t.fact_sales_raw, date_spine(t.dim_store))
    return forecast.forecast_daily(dense, t.holidays, horizon_days)


def volume_forecast_accuracy(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Back-test of the daily forecast: the last 28 days of each store held out and
    forecast from the days before, with the mean absolute error per store beside that of a plain mean."""
    t = Tables(spark, data_dir)
    dense = series.dense_daily_series(t.fact_sales_raw, date_spine(t.dim_store))
    return forecast.forecast_backtest(dense, t.holidays, horizon_days)


def seasonal_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, season, growth, disruption and holiday multipliers fitted to the observed series."""
    t = Tables(spark, data_dir)
    dense = series.dense_daily_series(t.fact_sales_raw, date_spine(t.dim_store))
    return forecast.fit_factors(dense.where(F.col("date") <= forecast.last_sale(dense)), t.holidays)


# --------------------------------------------------------------------------------------
# Keyed draws and imputation.

def hash_uniform(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Keyed uniform draw per distinct (store_key, date_key)."""
    f = Tables(spark, data_dir).fact_sales_raw
    return f.select("store_key", "date_key").distinct().withColumn("uniform", keyed_uniform(seed, "store_key", "date_key"))


HASH_UNIFORM_SQL = f"""
SELECT store_key, date_key, {uniform_draw_sql(1, 'store_key', 'date_key')} AS uniform
FROM (SELECT DISTINCT store_key, date_key FROM fact_sales_raw)
"""


def hash_normal(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Keyed standard-normal draw per distinct (store_key, date_key)."""
    f = Tables(spark, data_dir).fact_sales_raw
    return f.select("store_key", "date_key").distinct().withColumn("normal", keyed_normal(seed, "store_key", "date_key"))


HASH_NORMAL_SQL = f"""
SELECT store_key, date_key,
       sqrt(-2 * ln(greatest({uniform_draw_sql(1, 'store_key', 'date_key')}, 1e-10))) * cos(2 * pi() * {uniform_draw_sql(7920, 'store_key', 'date_key')}) AS normal
FROM (SELECT DISTINCT store_key, date_key FROM fact_sales_raw)
"""


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a product for lines with an unknown product from the store's own mix."""
    t = Tables(spark, data_dir)
    out = assign.weighted_product_assign(t.fact_sales_raw, t.dim_product)
    return out.select("store_key", "date_key", "txn_seq", "product_key", "assigned_product_key")


WEIGHTED_ASSIGN_SQL = f"""
WITH known AS (SELECT DISTINCT product_key FROM dim_product),
w AS (SELECT store_key, product_key, COUNT(*) AS wt FROM fact_sales_raw WHERE product_key IN (SELECT product_key FROM known) GROUP BY 1, 2),
sm AS (SELECT store_key, product_key, SUM(wt) OVER (PARTITION BY store_key ORDER BY product_key) / SUM(wt) OVER (PARTITION BY store_key) AS cs FROM w),
cw AS (SELECT product_key, SUM(wt) AS wt FROM w GROUP BY 1),
cm AS (SELECT product_key, SUM(wt) OVER (ORDER BY product_key) / SUM(wt) OVER () AS cs FROM cw),
todo AS (SELECT *, {uniform_draw_sql(1234, 'store_key', 'date_key', 'txn_seq')} AS u FROM fact_sales_raw
         WHERE product_key NOT IN (SELECT product_key FROM known)),
has AS (SELECT DISTINCT store_key FROM sm)
SELECT store_key, date_key, txn_seq, product_key,
  CASE WHEN store_key IN (SELECT store_key FROM has) THEN
    COALESCE((SELECT min_by(sm.product_key, sm.cs) FROM sm WHERE sm.store_key = todo.store_key AND sm.cs >= todo.u),
             (SELECT max_by(sm.product_key, sm.cs) FROM sm WHERE sm.store_key = todo.store_key))
  ELSE COALESCE((SELECT min_by(cm.product_key, cm.cs) FROM cm WHERE cm.cs >= todo.u),
                (SELECT max_by(cm.product_key, cm.cs) FROM cm)) END AS assigned_product_key
FROM todo
"""


def tiered_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a loyal (65%) or occasional customer for lines without one."""
    out = assign.tiered_customer_assign(Tables(spark, data_dir).fact_sales_raw)
    return out.select("store_key", "date_key", "txn_seq", "assigned_customer_key")


TIERED_ASSIGN_SQL = f"""
SELECT store_key, date_key, txn_seq,
  CAST(COALESCE(store_key, 0) * 100000 + CASE WHEN {uniform_draw_sql(4321, 'store_key', 'date_key', 'txn_seq')} < 0.65
       THEN floor({uniform_draw_sql(9876, 'store_key', 'date_key', 'txn_seq')} * 80) + 1
       ELSE 81 + floor({uniform_draw_sql(9876, 'store_key', 'date_key', 'txn_seq')} * 1920) END AS BIGINT) AS assigned_customer_key
FROM fact_sales_raw WHERE customer_key IS NULL
"""


def quantity_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a plausible quantity for lines whose quantity is missing or not positive."""
    out = assign.quantity_draw(Tables(spark, data_dir).fact_sales_raw)
    return out.select("store_key", "date_key", "txn_seq", "quantity_sold", "drawn_quantity")


QUANTITY_DRAW_SQL = f"""
WITH d AS (SELECT *, {uniform_draw_sql(42, 'store_key', 'date_key', 'txn_seq')} AS u, {uniform_draw_sql(73, 'store_key', 'date_key', 'txn_seq')} AS v
           FROM fact_sales_raw WHERE quantity_sold IS NULL OR quantity_sold <= 0)
SELECT store_key, date_key, txn_seq, quantity_sold,
       CAST(CASE WHEN u < 0.80 THEN 1 WHEN u < 0.95 THEN 2 WHEN u < 0.99 THEN 3 ELSE floor(v * 2 + 4) END AS INTEGER) AS drawn_quantity
FROM d
"""

