"""Espresso-machine maintenance: cleaned registry and fault log, and the questions asked of them.

Conventions shared by every question:

* machines are one row per distinct ``machine_id`` (landed repeats are identical);
* faults are one row per distinct ``event_id``, with ``machine_id`` and ``fault_code``
  trimmed and upper-cased, and only faults of registered machines count;
* a fault is unresolved when ``resolved`` is false (null is neither resolved nor open);
* a fault's day is the UTC date of ``event_ts``.

The fault log is skewed towards a few machines, so questions that look along a
machine's history first shrink it to one row per (machine, code, day) before any
window, which bounds a window partition by calendar days instead of by event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.operators.joins import join_dimension

#: Severity ranks, worst first has the highest number; anything else ranks 0.
SEVERITY_RANK = {"critical": 4, "high": 3, "medium": 2, "low": 1}


def norm_id(c) -> Column:
    """Identifiers are compared trimmed and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def norm_word(c) -> Column:
    """Enumerated words (status, severity) are compared trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def severity_rank(c) -> Column:
    s = norm_word(c)
    out = F.lit(0)
    for name, rank in SEVERITY_RANK.items():
        out = F.when(s == name, F.lit(rank)).otherwise(out)
    return out


def distinct_machines(machines: DataFrame) -> DataFrame:
    """One row per machine_id (landed repeats are identical copies)."""
    return machines.dropDuplicates(["machine_id"])


def normalized_faults(faults: DataFrame) -> DataFrame:
    """One row per event_id with ids and codes trimmed and upper-cased, severity lower-cased."""
    return faults.dropDuplicates(["event_id"]).withColumns(
        {
            "machine_id": norm_id("machine_id"),
            "fault_code": norm_id("fault_code"),
            "severity": norm_word("severity"),
        }
    )


def registered_faults(machines: DataFrame, faults: DataFrame) -> DataFrame:
    """Normalised faults of registered machines, with ``day`` = UTC date of event_ts."""
    ids = distinct_machines(machines).select("machine_id")
    f = normalized_faults(faults).join(ids, "machine_id", "left_semi")
    return f.withColumn("day", F.to_date("event_ts"))


def quarantine_faults(machines: DataFrame, faults: DataFrame) -> DataFrame:
    """Normalised faults whose machine is null or not registered, with the reason."""
    ids = distinct_machines(machines).select("machine_id")
    f = normalized_faults(faults).join(ids, "machine_id", "left_anti")
    return f.withColumn(
        "reason", F.when(F.col("machine_id").isNull(), "null machine_id").otherwise("unknown machine_id")
    )


def unresolved_counts(machines: DataFrame, faults: DataFrame) -> DataFrame:
    """Every machine with its number of unresolved faults (0 when none)."""
    f = registered_faults(machines, faults)
    per = f.groupBy("machine_id").agg(F.count_if(F.col("resolved") == F.lit(False)).alias("n"))
    return (
        distinct_machines(machines)
        .select("machine_id")
        .join(per, "machine_id", "left")
        .select("machine_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("unresolved_count"))
    )


def due_for_service(machines: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Machines never serviced or last serviced more than ``days`` before ``as_of``."""
    end = F.lit(as_of).cast("date")
    m = distinct_machines(machines)
    return m.where(F.col("last_service").isNull() | (F.col("last_service") < F.date_sub(end, days))).select(
        "machine_id", "last_service", F.datediff(end, F.col("last_service")).alias("days_since_service")
    )


def assets_with_fault(
    machines: DataFrame, faults: DataFrame, code: str | None = None, as_of: str | None = None, days: int | None = None
) -> DataFrame:
    """Machines that logged ``code`` (any code when None), optionally in the last ``days``
    days up to ``as_of``, with the number of such faults and the latest time."""
    # Copies of an event are identical, so filters come before repeats are removed.
    if code is not None:
        faults = faults.where(norm_id("fault_code") == F.lit(code.strip().upper()))
    if as_of is not None and days is not None:
        end = F.lit(as_of).cast("date")
        faults = faults.where(F.to_date("event_ts").between(F.date_sub(end, days - 1), end))
    f = registered_faults(machines, faults)
    return f.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("fault_count"), F.max("event_ts").alias("last_event_ts")
    )


FAULT_HISTORY_COLUMNS = [
    "machine_id", "location_name", "machine_model", "status", "event_id", "event_ts", "fault_code",
    "fault_desc", "severity", "resolved", "resolved_ts", "technician_id",
]


def fault_history(
    machines: DataFrame, faults: DataFrame, location: str | None = None, machine: str | None = None
) -> DataFrame:
    """Faults with machine attributes, for one location (exact match), one machine or all, in time order."""
    m = distinct_machines(machines)
    if machine is not None:
        m = m.where(norm_id("machine_id") == norm_id(F.lit(machine)))
        faults = faults.where(norm_id("machine_id") == norm_id(F.lit(machine)))
    if location is not None:
        m = m.where(F.col("location_name") == F.lit(location))
    f = registered_faults(machines, faults).drop("day")
    attrs = m.select("machine_id", "location_name", "machine_model", "status")
    return join_dimension(f, attrs, "machine_id").select(*FAULT_HISTORY_COLUMNS).orderBy(
        "machine_id", "event_ts", "event_id"
    )


def similar_assets(machines: DataFrame, faults: DataFrame, asset: str) -> DataFrame:
    """Machines sharing fault codes with ``asset``: shared count and Jaccard ratio.

    Works on distinct (machine, code) pairs; the chosen machine's codes are a small
    filtered side, so the join is by code and never pairs all machines with each other.
    """
    pairs = registered_faults(machines, faults).select("machine_id", "fault_code").distinct()
    target = norm_id(F.lit(asset))
    mine = pairs.where(F.col("machine_id") == target).select("fault_code")
    n_mine = mine.agg(F.count(F.lit(1))).scalar()
    sizes = pairs.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n_codes"))
    shared = (
        pairs.where(F.col("machine_id") != target)
        .join(mine, "fault_code")
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("shared_codes"))
    )
    return shared.join(sizes, "machine_id").select(
        "machine_id",
        "shared_codes",
        (F.col("shared_codes") / (F.col("n_codes") + n_mine - F.col("shared_codes"))).alias("jaccard"),
    )


def repeat_faults(machines: DataFrame, faults: DataFrame, n: int = 3, days: int = 18) -> DataFrame:
    """Faults whose machine and code have at least ``n`` faults in the ``days`` calendar
    days ending on the fault's day (inclusive), with that count.

    Faults are first counted per (machine, code, day); the range window then runs over at
    most one row per calendar day, so a burst on one hot machine stays cheap. The counts
    are joined back to the faults on (machine, code, day).
    """
    f = registered_faults(machines, faults)
    return flag_repeats(f, n, days)


def flag_repeats(f: DataFrame, n: int = 3, days: int = 18) -> DataFrame:
    """The windowed repeat count over already normalised, registered faults."""
    per_day = f.groupBy("machine_id", "fault_code", "day").agg(F.count(F.lit(1)).alias("_k"))
    w = (
        Window.partitionBy("machine_id", "fault_code")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    counted = per_day.withColumn("window_count", F.sum("_k").over(w)).where(F.col("window_count") >= n)
    return f.join(counted.drop("_k"), ["machine_id", "fault_code", "day"]).select(
        "event_id", "machine_id", "fault_code", "event_ts", F.col("window_count").cast("bigint")
    )


def machine_fault_summary(machines: DataFrame, faults: DataFrame) -> DataFrame:
    """Per registered machine: fault and unresolved counts, worst open severity, latest fault."""
    f = registered_faults(machines, faults)
    open_ = F.col("resolved") == F.lit(False)
    rank = severity_rank("severity")
    return f.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("fault_count"),
        F.count_if(open_).alias("unresolved_count"),
        F.max(F.when(open_, rank)).alias("worst_rank"),
        F.max_by(F.when(open_, F.col("severity")), F.when(open_, F.struct(rank, F.col("event_ts"), F.col("event_id")))).alias(
            "worst_open_severity"
        ),
        F.max("event_ts").alias("latest_fault_ts"),
        F.max_by(F.col("fault_code"), F.struct("event_ts", "event_id")).alias("latest_fault_code"),
    )


def attention_ranking(machines: DataFrame, faults: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` machines needing attention (an open fault, or status degraded/offline),
    ranked by worst open severity, open count, latest fault time and machine id."""
    m = distinct_machines(machines).select("machine_id", norm_word("status").alias("status"))
    s = m.join(machine_fault_summary(machines, faults), "machine_id", "left")
    open_n = F.coalesce(F.col("unresolved_count"), F.lit(0)).cast("bigint")
    bad_status = F.coalesce(F.col("status").isin("degraded", "offline"), F.lit(False))
    reason = (
        F.when((open_n > 0) & bad_status, "open fault and status")
        .when(open_n > 0, "open fault")
        .when(bad_status, "status")
    )
    cand = s.select(
        "machine_id",
        reason.alias("reason"),
        F.when(open_n > 0, F.col("worst_open_severity")).alias("worst_open_severity"),
        open_n.alias("unresolved_count"),
        "latest_fault_ts",
        F.coalesce(F.col("worst_rank"), F.lit(-1)).alias("_rank"),
    ).where(F.col("reason").isNotNull())
    order = [
        F.col("_rank").desc(), F.col("unresolved_count").desc(),
        F.col("latest_fault_ts").desc_nulls_last(), F.col("machine_id").asc(),
    ]
    top = cand.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine_id", "reason", "worst_open_severity", "unresolved_count", "latest_fault_ts",
    )


def asset_briefing(
    machines: DataFrame,
    faults: DataFrame,
    latest_reports: DataFrame,
    open_parts: DataFrame,
    as_of: str,
) -> DataFrame:
    """One row per machine: status, age, last service, fault and unresolved counts, latest
    fault code, latest report file and the sorted parts on pending orders.

    Every side is aggregated to one row per machine first, so the final joins are
    one-to-one and no side multiplies another.
    """
    m = distinct_machines(machines)
    s = machine_fault_summary(machines, faults)
    out = (
        m.join(s, "machine_id", "left")
        .join(latest_reports, "machine_id", "left")
        .join(open_parts, "machine_id", "left")
    )
    return out.select(
        "machine_id",
        norm_word("status").alias("status"),
        F.datediff(F.lit(as_of).cast("date"), F.col("install_date")).alias("age_days"),
        "last_service",
        F.coalesce("fault_count", F.lit(0)).cast("bigint").alias("fault_count"),
        F.coalesce("unresolved_count", F.lit(0)).cast("bigint").alias("unresolved_count"),
        "latest_fault_code",
        "latest_report_file",
        F.coalesce("open_order_parts", F.array().cast("array<string>")).alias("open_order_parts"),
    )
