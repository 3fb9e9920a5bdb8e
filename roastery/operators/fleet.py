"""The fault log beside what technicians write and order: which fault a report describes, how long
machines stood still, what happened to each of them, and which parts a visit needs.

Identifiers are compared trimmed and upper-cased, as in :mod:`roastery.operators.maintenance`. A hot
machine may hold much of the log, so its rows are first reduced or cut by day or month, and no step
needs all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators import documents as docs
from roastery.operators import maintenance as M
from roastery.operators.text import PART_ID_RE
from roastery.session import ensure_checkpoint_dir

#: A pressure reading: a number that is no part of another word or number, then "bar".
READING_RE = r"(?i)(?<![\p{L}\p{N}.,\-])(\d+(?:\.\d+)?) ?bar(?![\p{L}\p{N}])"


def part_numbers(text: str = "raw_text") -> Column:
    """Distinct part numbers in a text; empty for null."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(PART_ID_RE), 0))
    return F.coalesce(found, F.array().cast("array<string>"))


def full_reports(files: DataFrame) -> DataFrame:
    """One row per report file: its ``path``, ``raw_text``, fields (ids normalised) and ``report_day``."""
    fields = docs.extract_fields(docs.raw_reports(files), keep=["path", "raw_text", "modification_time"])
    ids = {name: M.norm_id(name) for name in ("machine_id", "fault_code")}
    return docs.with_report_day(fields).withColumns(ids)


def match_reports(reports: DataFrame, faults: DataFrame, days: int = 7) -> DataFrame:
    """The logged fault each report describes: the latest with its machine and code, logged on the day
    of the report or at most ``days`` days before.

    The log is first reduced to the latest fault of each machine, code and day. A report then looks up
    each day it may refer to, so that both sides are joined on whole keys.
    """
    keys = ["machine_id", "fault_code", "day"]
    logged = M.normalized_faults(faults).groupBy("machine_id", "fault_code", F.to_date("event_ts").alias("day"))
    latest = logged.agg(F.max(F.struct("event_ts", "event_id")).alias("fault"))
    back = F.transform(F.sequence(F.lit(0), F.lit(days)), lambda n: F.date_sub("report_day", n.cast("int")))
    complete = F.col("machine_id").isNotNull() & F.col("fault_code").isNotNull() & F.col("report_day").isNotNull()
    asked = reports.where(complete).select("path", "machine_id", "fault_code", F.explode(back).alias("day"))
    found = asked.join(latest, keys).groupBy("path").agg(F.max("fault").alias("fault"))
    outcome = F.when(~complete, "incomplete").when(F.col("fault").isNotNull(), "matched").otherwise("not logged")
    return reports.join(found, "path", "left").select(
        "path", outcome.alias("outcome"), F.col("fault.event_id").alias("event_id"),
        F.datediff("report_day", F.to_date("fault.event_ts")).alias("days_to_report"),
    )


def faults_without_report(faults: DataFrame, matches: DataFrame) -> DataFrame:
    """Logged faults that no report describes."""
    described = matches.select("event_id").where(F.col("event_id").isNotNull())
    return M.normalized_faults(faults).join(described, "event_id", "left_anti").select("event_id", "machine_id", "event_ts", "fault_code")


def _micros(day: Column) -> Column:
    return F.unix_micros(day.cast("timestamp"))


def machine_uptime(machines: DataFrame, faults: DataFrame, first: str = "2024-01-01", last: str = "2026-12-01") -> DataFrame:
    """Hours per machine and month, from ``first`` to ``last`` month, in which at least one fault was open.

    Unresolved faults stay open to the end of the last month. Faults are cut at month ends before those
    that overlap are merged, so that only one month of one machine is sorted together.
    """
    begin, end = F.lit(first).cast("date"), F.add_months(F.lit(last).cast("date"), 1)
    known = M.distinct_machines(machines).select("machine_id", "install_date")
    month, micros_per_hour = F.col("month"), 3_600_000_000
    opens = F.greatest(month, "install_date")

    until = F.coalesce("resolved_ts", F.when(~F.col("resolved"), end.cast("timestamp")))
    cut_from, cut_to = F.greatest(F.to_date("event_ts"), begin), F.least(F.to_date("until"), F.date_sub(end, 1))
    months = F.when(cut_from <= cut_to, F.sequence(F.trunc(cut_from, "month"), F.trunc(cut_to, "month"), F.expr("INTERVAL 1 MONTH")))
    pieces = (
        M.normalized_faults(faults).select("machine_id", "event_ts", until.alias("until")).where("until >= event_ts")
        .join(known, "machine_id").select("*", F.explode(months).alias("month"))
        .groupBy("machine_id", "month", F.greatest(F.unix_micros("event_ts"), _micros(opens)).alias("start"))
        .agg(F.max(F.least(F.unix_micros("until"), _micros(F.add_months(month, 1)))).alias("stop"))
    )
    before = Window.partitionBy("machine_id", "month").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("stop") - F.greatest("start", F.max("stop").over(before)), F.lit(0))
    opened = pieces.withColumn("added", added).groupBy("machine_id", "month").agg((F.sum("added") / micros_per_hour).alias("open_hours"))

    every = F.sequence(begin, F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = known.select("machine_id", "install_date", F.explode(F.filter(every, lambda m: F.last_day(m) >= F.col("install_date"))).alias("month"))
    hours = ((_micros(F.add_months(month, 1)) - _micros(opens)) / micros_per_hour).alias("hours")
    return grid.select("machine_id", "month", hours).join(opened, ["machine_id", "month"], "left").fillna(0.0, ["open_hours"]).withColumn(
        "open_share", F.col("open_hours") / F.col("hours")
    )


def machine_timeline(machines: DataFrame, faults: DataFrame, reports: DataFrame, orders: DataFrame, machine: str | None = None) -> DataFrame:
    """Everything known about each machine in order of time: installation, last service, faults, reports, orders.

    A position is the number of entries on earlier days and the place within the day, so no task sorts a
    machine's whole history. Entries without a date come last.
    """
    ensure_checkpoint_dir(machines.sparkSession)
    known = M.distinct_machines(machines)
    if machine is not None:
        known = known.where(F.col("machine_id") == M.norm_id(F.lit(machine)))
    none = F.lit(None).cast("string")

    def entries(rows: DataFrame, kind: str, date: Column, entry_id: Column = none, code: Column = none) -> DataFrame:
        return rows.select(
            M.norm_id("machine_id").alias("machine_id"), date.alias("entry_date"), F.lit(kind).alias("entry_type"),
            entry_id.alias("entry_id"), M.norm_id(code).alias("fault_code"),
        )

    code = F.col("fault_code")
    logged = (
        entries(M.normalized_faults(faults), "fault", F.to_date("event_ts"), F.col("event_id"), code)
        .unionByName(entries(reports, "report", F.col("report_day"), F.col("path"), code))
        .unionByName(entries(orders, "order", F.to_date("created_ts"), F.col("request_id"), code))
        .join(known.select("machine_id"), "machine_id", "left_semi")
    )
    own = entries(known, "installed", F.col("install_date")).unionByName(
        entries(known.where(F.col("last_service").isNotNull()), "serviced", F.col("last_service"))
    )
    history = logged.unionByName(own).checkpoint()
    earlier = Window.partitionBy("machine_id").orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = history.groupBy(F.col("machine_id").alias("machine"), F.col("entry_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = days.withColumnRenamed("machine", "machine_id").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same_day = (history["machine_id"] == days["machine_id"]) & history["entry_date"].eqNullSafe(days["day"])
    place = F.row_number().over(Window.partitionBy(history["machine_id"], "entry_date").orderBy("entry_type", "entry_id"))
    return history.join(days, same_day).select(
        history["machine_id"], (F.col("before") + place).cast("int").alias("position"), "entry_date", "entry_type", "entry_id", "fault_code"
    )


def pressure_trend(reports: DataFrame) -> DataFrame:
    """Per machine: how the pressure readings in its reports develop, and the parts named in the latest ones."""
    ensure_checkpoint_dir(reports.sparkSession)
    readings = F.transform(F.regexp_extract_all("raw_text", F.lit(READING_RE), 1), lambda r: r.cast("double"))
    dated = reports.where(F.col("machine_id").isNotNull() & F.col("report_day").isNotNull()).select(
        "machine_id", "report_day", readings.alias("readings"), part_numbers().alias("parts")
    ).checkpoint()
    read = dated.select("machine_id", "report_day", F.explode("readings").alias("bar"))
    slope = F.round(30 * F.regr_slope("bar", F.unix_date("report_day")), 6)
    trend = read.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("report_day").alias("last_day"),
        F.when(F.min("report_day") < F.max("report_day"), slope).alias("slope_bar_per_30_days"),
    )
    latest = dated.join(trend.select("machine_id", F.col("last_day").alias("report_day")), ["machine_id", "report_day"])
    bars = latest.select("machine_id", F.explode("readings").alias("bar")).groupBy("machine_id").agg(F.avg("bar").alias("latest_pressure_bar"))
    parts = latest.select("machine_id", F.explode("parts").alias("part")).groupBy("machine_id").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    return trend.join(bars, "machine_id").join(parts, "machine_id", "left").select(
        "machine_id", "reading_count", "last_day", "latest_pressure_bar", "slope_bar_per_30_days",
        F.coalesce("parts", F.array().cast("array<string>")).alias("latest_parts"),
    )


def visit_parts(machines: DataFrame, faults: DataFrame, reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Parts to bring to each location: those that a report or a later order names for an open fault of its
    machines, one for each machine that needs it."""
    is_open = M.registered_faults(machines, faults).where(~F.col("resolved")).select("event_id", "machine_id", "fault_code", "event_ts")
    described = match_reports(reports, faults).join(reports.select("path", part_numbers().alias("parts")), "path")
    by_report = described.select("event_id", F.explode("parts").alias("part_id")).join(is_open, "event_id").select("machine_id", "part_id")
    since = is_open.groupBy("machine_id", "fault_code").agg(F.min("event_ts").alias("since"))
    by_order = orders.withColumns({name: M.norm_id(name) for name in ("machine_id", "fault_code")}).join(since, ["machine_id", "fault_code"])
    needed = by_report.unionByName(by_order.where("created_ts >= since").select("machine_id", "part_id")).distinct()
    places = M.distinct_machines(machines).select("machine_id", "location_name")
    return needed.join(places, "machine_id").groupBy("location_name", "part_id").agg(
        F.count(F.lit(1)).alias("quantity"), F.array_sort(F.collect_list("machine_id")).alias("machine_ids")
    )
