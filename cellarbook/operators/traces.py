"""Trace correlation: orders parsed from the log and attached to every message of their trace.

A trace is the set of log rows sharing a trace id (exact, case-sensitive). Its order is parsed from
its ORDER rows; every message of the trace is paired with each distinct order, and the time of
every pair is repaired to the latest time seen in the trace.

Skew: one trace id (for example the heartbeat id) may carry a large share of all lines. Nothing
here gathers a whole trace into one task or one row: messages are deduplicated by
(trace, type, details) with map-side partial aggregation, trace times are a partial max, and the
final pairing is an equi-join that adaptive execution can split when one trace is hot. Only a trace's
distinct orders come together in one row: each of them is paired with all of the trace's messages, its
order lines included, so a trace can only have few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.parsing import order_fields
from cellarbook.tables_sql import with_tables

CLEAN_LOG_COLUMNS = [
    "trace_id", "timestamp", "message_type", "details",
    "transaction_type", "code", "units", "date",
]
ORDER_COLUMNS = ["transaction_type", "code", "units"]


def with_order_fields(rows: DataFrame, details: str = "details") -> DataFrame:
    """Add transaction_type, code and units parsed from ORDER details."""
    side, code, units = order_fields(F.col(details))
    return rows.withColumns({"transaction_type": side, "code": code, "units": units})


def parsed_orders(typed_logs: DataFrame) -> DataFrame:
    """One row per ORDER line (exact type), repeats and null trace ids included, with its own time."""
    orders = typed_logs.where(F.col("message_type") == "ORDER")
    return with_order_fields(orders).select(
        "source_file", "line_no", "trace_id", "timestamp", *ORDER_COLUMNS
    )


def trace_messages(typed_logs: DataFrame) -> DataFrame:
    """Distinct (trace_id, message_type, details) of traced rows, with their latest time."""
    return (
        typed_logs.where(F.col("trace_id").isNotNull())
        .groupBy("trace_id", "message_type", "details")
        .agg(F.max("timestamp").alias("latest_time"))
    )


def order_of_message() -> Column:
    """The parsed order of an ORDER message as a struct of ORDER_COLUMNS; null for other messages."""
    side, code, units = order_fields(F.col("details"))
    order = F.struct(side.alias("transaction_type"), code.alias("code"), units.alias("units"))
    return F.when(F.col("message_type") == "ORDER", order)


def ordered_traces(messages: DataFrame) -> DataFrame:
    """Per trace with an order: its repaired time and its distinct orders, as an array.

    The time is the trace's latest non-null one, null when it has none. Different details texts may
    parse to the same order.
    """
    return (
        messages.select("trace_id", "latest_time", order_of_message().alias("order"))
        .groupBy("trace_id")
        .agg(F.max("latest_time").alias("timestamp"), F.collect_set("order").alias("orders"))
        .where(F.size("orders") > 0)
    )


def clean_logs(typed_logs: DataFrame) -> DataFrame:
    """Cleaned trace log: every message of an ordered trace paired with each distinct order.

    Timestamps are repaired to the trace's latest time (all of them, not only missing ones), and
    ``date`` is that time's UTC day. Repeated messages collapse; traces without an order and rows
    without a trace id vanish. Pairs are distinct by construction: messages are distinct per
    trace, orders are distinct per trace and the time is one value per trace.
    """
    return clean_logs_from_messages(trace_messages(typed_logs))


def clean_logs_from_messages(messages: DataFrame) -> DataFrame:
    """The cleaned trace log from :func:`trace_messages` rows.

    The messages feed two branches (each trace's time and orders, and the pairing). Given a stored
    messages table, each branch reads only its columns and the log is parsed once.
    """
    return (
        messages.select("trace_id", "message_type", "details")
        .join(ordered_traces(messages), "trace_id")
        .select("trace_id", "timestamp", "message_type", "details", F.inline("orders"))
        .withColumn("date", F.to_date("timestamp"))
        .select(*CLEAN_LOG_COLUMNS)
    )


FAILED_STATUSES = ("FAILED", "CANCELLED", "REJECTED")


def order_outcomes_daily(clean: DataFrame) -> DataFrame:
    """Per trade day: ordered traces, how many completed, failed or are still pending.

    Traces are reduced to one row first (partial aggregation), then counted per day.
    """
    per_trace = clean.groupBy("trace_id").agg(
        F.max("date").alias("date"),
        F.max(F.col("details") == "COMPLETED").alias("_completed"),
        F.max(F.col("details").isin(*FAILED_STATUSES)).alias("_failed"),
    )
    completed = F.coalesce(F.col("_completed"), F.lit(False))
    failed = ~completed & F.coalesce(F.col("_failed"), F.lit(False))
    return (
        per_trace.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("traces"),
            F.count(F.when(completed, 1)).alias("completed"),
            F.count(F.when(failed, 1)).alias("failed"),
            F.count(F.when(~completed & ~failed, 1)).alias("pending"),
        )
        .withColumn("completion_rate", F.col("completed") / F.col("traces"))
    )


def order_completion_latency(typed_logs: DataFrame) -> DataFrame:
    """Seconds from a trace's first ORDER line to its first COMPLETED line, by their own times."""
    timed = typed_logs.where(F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull())
    per_trace = timed.groupBy("trace_id").agg(
        F.min(F.when(F.col("message_type") == "ORDER", F.col("timestamp"))).alias("order_time"),
        F.min(F.when(F.col("details") == "COMPLETED", F.col("timestamp"))).alias("completed_time"),
    )
    return per_trace.where(
        F.col("order_time").isNotNull() & F.col("completed_time").isNotNull()
    ).withColumn(
        "latency_seconds", F.unix_seconds("completed_time") - F.unix_seconds("order_time")
    )


def multi_order_traces(orders: DataFrame) -> DataFrame:
    """Traces carrying two or more distinct parsed orders (nulls compare equal)."""
    order = F.struct(*ORDER_COLUMNS)
    return (
        orders.where(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(F.count_distinct(order).alias("orders"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("orders") >= 2)
    )


def trace_time_repair_audit(typed_logs: DataFrame) -> DataFrame:
    """How far the time repair moves each trace's order, and whether it changes the trade day."""
    traced = typed_logs.where(F.col("trace_id").isNotNull())
    per_trace = traced.groupBy("trace_id").agg(
        F.min(
            F.when((F.col("message_type") == "ORDER") & F.col("timestamp").isNotNull(), F.col("timestamp"))
        ).alias("order_time"),
        F.max("timestamp").alias("repaired_time"),
    )
    return per_trace.where(F.col("order_time").isNotNull()).select(
        "trace_id",
        "order_time",
        "repaired_time",
        (F.unix_seconds("repaired_time") - F.unix_seconds("order_time")).alias("shift_seconds"),
        (F.to_date("repaired_time") != F.to_date("order_time")).alias("day_changed"),
    )


# ---- DuckDB statements of what each trace report returns, over the raw tables ----------------

MULTI_ORDER_TRACES_SQL = with_tables("""
SELECT trace_id, count(DISTINCT (transaction_type, code, units)) AS orders, count(*) AS lines
FROM parsed_orders WHERE trace_id IS NOT NULL GROUP BY trace_id
HAVING count(DISTINCT (transaction_type, code, units)) >= 2""")

ORDER_OUTCOMES_DAILY_SQL = with_tables("""
SELECT date, count(*) AS traces, count(*) FILTER (WHERE done) AS completed,
       count(*) FILTER (WHERE NOT done AND failed) AS failed,
       count(*) FILTER (WHERE NOT done AND NOT failed) AS pending,
       count(*) FILTER (WHERE done) / count(*) AS completion_rate
FROM (SELECT trace_id, max(date) AS date, bool_or(details = 'COMPLETED') IS TRUE AS done,
             bool_or(details IN ('FAILED', 'CANCELLED', 'REJECTED')) IS TRUE AS failed
      FROM clean_logs GROUP BY trace_id)
GROUP BY date""")

ORDER_COMPLETION_LATENCY_SQL = with_tables("""
SELECT trace_id, order_time, completed_time,
       CAST(epoch(completed_time) - epoch(order_time) AS BIGINT) AS latency_seconds
FROM (SELECT trace_id, min(timestamp) FILTER (WHERE message_type = 'ORDER') AS order_time,
             min(timestamp) FILTER (WHERE details = 'COMPLETED') AS completed_time
      FROM typed_logs WHERE trace_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY trace_id)
WHERE order_time IS NOT NULL AND completed_time IS NOT NULL""")

TRACE_TIME_REPAIR_AUDIT_SQL = with_tables("""
SELECT o.trace_id, o.order_time, r.repaired_time,
       CAST(epoch(r.repaired_time) - epoch(o.order_time) AS BIGINT) AS shift_seconds,
       CAST(r.repaired_time AS DATE) <> CAST(o.order_time AS DATE) AS day_changed
FROM (SELECT trace_id, min(timestamp) AS order_time FROM typed_logs
      WHERE message_type = 'ORDER' AND trace_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY trace_id) o
JOIN (SELECT DISTINCT trace_id, timestamp AS repaired_time FROM clean_logs) r ON o.trace_id = r.trace_id""")
