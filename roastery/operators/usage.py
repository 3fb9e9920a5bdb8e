"""Model-serving usage log: hourly traffic, per-user summaries with cost, limit audits and
latency percentiles. Each request_id counts once (a row logged twice is one request)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Prices in USD per million tokens: endpoint -> (input, output).
PRICES_PER_MILLION = {
    "chat-large-v2": (3.00, 15.00),
    "chat-small-v1": (0.25, 1.25),
    "embed-text-v3": (0.10, 0.0),
    "code-assist-v1": (1.00, 5.00),
    "rerank-v1": (0.50, 0.0),
}


def distinct_requests(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["request_id"])


def price_table(spark: SparkSession, prices: dict[str, tuple[float, float]] = PRICES_PER_MILLION) -> DataFrame:
    rows = [(k, float(a), float(b)) for k, (a, b) in prices.items()]
    return spark.createDataFrame(rows, "endpoint_name string, in_price double, out_price double")


def hourly(log: DataFrame, endpoint: str) -> DataFrame:
    """Requests and tokens per hour and requester for one endpoint, newest hour first."""
    r = distinct_requests(log.where(F.col("endpoint_name") == endpoint))
    return (
        r.groupBy(F.date_trunc("hour", "request_time").alias("hour"), "requester")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("input_token_count").alias("input_tokens"),
            F.sum("output_token_count").alias("output_tokens"),
        )
        .orderBy(F.col("hour").desc(), F.col("requester").asc())
    )


def _with_prices(requests: DataFrame, prices: DataFrame) -> tuple[DataFrame, Column]:
    """Requests with their endpoint's prices (broadcast: one row per model), and what each costs."""
    cost = (
        F.coalesce(F.col("input_token_count"), F.lit(0)) * F.coalesce(F.col("in_price"), F.lit(0.0))
        + F.coalesce(F.col("output_token_count"), F.lit(0)) * F.coalesce(F.col("out_price"), F.lit(0.0))
    ) / F.lit(1e6)
    return requests.join(F.broadcast(prices), "endpoint_name", "left"), cost


def summary(log: DataFrame, prices: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per user (requester lower-cased) over the last ``days`` days up to ``as_of``:
    calls, tokens, mean latency and cost from the price list (broadcast join)."""
    end = F.lit(as_of).cast("date")
    # Bounds on the stored time itself reach the scan; copies are identical, so filtering first is safe.
    since, until = F.date_sub(end, days - 1).cast("timestamp"), F.date_add(end, 1).cast("timestamp")
    r = distinct_requests(log.where((F.col("request_time") >= since) & (F.col("request_time") < until)))
    r, cost = _with_prices(r, prices)
    return r.groupBy(F.lower("requester").alias("requester")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("input_token_count"), F.lit(0)).cast("bigint").alias("input_tokens"),
        F.coalesce(F.sum("output_token_count"), F.lit(0)).cast("bigint").alias("output_tokens"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.sum(cost).alias("cost_usd"),
    )


def monthly_bill(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Calls, tokens, mean latency and cost per UTC month by user, by model, by tag and in total, with
    each one's share of the month's cost. A missing tag is a member of its own.

    Requests are summed once for each combination that occurs; the four groupings then share these few
    rows, so the log is read and shuffled once.
    """
    r, cost = _with_prices(distinct_requests(log), prices)
    members = {"user": F.lower("requester"), "model": F.col("endpoint_name"), "tag": F.col("tag")}
    sums = r.groupBy(F.trunc("request_time", "month").alias("month"), *[c.alias(name) for name, c in members.items()]).agg(
        F.count("*").alias("calls"),
        F.sum("input_token_count").alias("input_tokens"),
        F.sum("output_token_count").alias("output_tokens"),
        F.sum("latency_ms").alias("latency"),
        F.count("latency_ms").alias("timed"),
        F.sum(cost).alias("cost_usd"),
    )
    grouped = sums.groupingSets([["month", name] for name in members] + [["month"]], "month", *members).agg(
        *[F.struct(*[F.grouping(name).alias(name) for name in members]).alias("summed")],
        F.sum("calls").alias("calls"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("input_tokens", "output_tokens")],
        F.try_divide(F.sum("latency"), F.sum("timed")).alias("avg_latency_ms"),
        F.sum("cost_usd").alias("cost_usd"),
    )
    dimension, member = F.lit("total"), F.lit(None).cast("string")
    for name in members:
        own = F.col("summed")[name] == 0
        dimension, member = F.when(own, name).otherwise(dimension), F.when(own, F.col(name)).otherwise(member)
    month_cost = F.max(F.when(F.col("dimension") == "total", F.col("cost_usd"))).over(Window.partitionBy("month"))
    return grouped.select(
        "month", dimension.alias("dimension"), member.alias("member"), "calls", "input_tokens", "output_tokens", "avg_latency_ms", "cost_usd"
    ).withColumn("cost_share", F.try_divide("cost_usd", month_cost))


def limit_audit(log: DataFrame, max_calls: int = 10, max_tokens: int = 20000) -> DataFrame:
    """Requests past a per-user hourly call limit or token budget, found after the fact.

    Running counts are windows partitioned by (user, clock hour), so a partition holds one
    user's hour of traffic even for the busiest service account.
    """
    r = distinct_requests(log).withColumns(
        {"requester_user": F.lower("requester"), "period_start": F.date_trunc("hour", "request_time")}
    )
    w = Window.partitionBy("requester_user", "period_start").orderBy("request_time", "request_id")
    tok = F.coalesce(F.col("input_token_count"), F.lit(0)) + F.coalesce(F.col("output_token_count"), F.lit(0))
    r = r.withColumns(
        {
            "running_calls": F.row_number().over(w).cast("bigint"),
            "running_tokens": F.sum(tok).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"),
        }
    )
    over_c = F.col("running_calls") > max_calls
    over_t = F.col("running_tokens") > max_tokens
    return r.where(over_c | over_t).select(
        "request_id", "requester_user", "period_start", "running_calls", "running_tokens",
        F.when(over_c & over_t, "calls and tokens").when(over_c, "calls").otherwise("tokens").alias("reason"),
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """p50 and p95 latency per endpoint and UTC day: the latency whose rank fraction (share of
    requests at or below it) is nearest the target, ties to the smaller latency.

    Requests are first counted per latency value, so a day of any traffic is as many rows as
    it has distinct latencies, and every group is answered in the same, exact way.
    """
    r = distinct_requests(log.where(F.col("latency_ms").isNotNull())).withColumn("day", F.to_date("request_time"))
    counts = r.groupBy("endpoint_name", "day", "latency_ms").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("endpoint_name", "day")
    upto = group.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"calls": F.sum("_n").over(group), "_share": F.sum("_n").over(upto) / F.sum("_n").over(group)})

    def nearest(q: float) -> Column:
        return F.min(F.struct(F.abs(F.col("_share") - F.lit(q)).alias("d"), F.col("latency_ms").alias("v")))["v"]

    return ranked.groupBy("endpoint_name", "day", "calls").agg(
        nearest(0.5).cast("bigint").alias("p50_latency_ms"), nearest(0.95).cast("bigint").alias("p95_latency_ms")
    )
