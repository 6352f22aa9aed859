"""Daily ordered units from the live log, counting lines that land at most two days late.

A line counts only when its file's landing day is at most ``max_delay_days`` after the line's own
day. The stream's clock is the landing day, not the time written in a line, so a line dated far in
the future closes nothing. A day's rows are emitted once, in append mode, when files have landed that
are too late for it, and their state (three numbers a product) is dropped. Products share the state of a
day in a fixed number of slices. Re-delivered lines are removed by a deduplication bounded by the same clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellarbook.functions.parsing import landing_day
from cellarbook.operators.traces import with_order_fields
from cellarbook.sources.logs import parse_log_lines
from cellarbook.streaming.frames import STATE_SCHEMA, pack, unpack
from cellarbook.tables_sql import with_tables

MAX_DELAY_DAYS = 2
#: Groups that the products of one day are dealt into.
SLICES = 4
#: Files may arrive a day out of order. Half a day keeps the clock off midnight, where landing days lie.
ARRIVAL_SLACK = "36 hours"
#: Later landing days count as this one, as pandas has no times after it.
LAST_LANDING = "2262-01-01"
UNITS_SCHEMA = "code string, day date, orders bigint, units bigint"


def order_units_with_lateness(lines: DataFrame, max_delay_days: int = MAX_DELAY_DAYS) -> DataFrame:
    """Streaming (or batch) daily orders and units per product; columns code, day, orders, units."""
    typed = parse_log_lines(lines)
    orders = with_order_fields(typed.where(F.col("message_type") == "ORDER")).where(
        F.col("timestamp").isNotNull() & F.col("code").isNotNull()
    )
    counted = orders.select(
        "source_file", "line_no", "code", F.to_date("timestamp").alias("day"), F.col("units").cast("bigint").alias("units"),
        landing_day(F.col("source_file")).cast("timestamp").alias("landed"),
    ).where(F.col("landed") <= F.date_add("day", max_delay_days))
    key = ["source_file", "line_no"]
    if not lines.isStreaming:
        totals = (F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
        return counted.dropDuplicates(key).groupBy("code", "day").agg(*totals)

    def add_up(group: tuple[dt.date, int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add a batch's orders to a slice of a day, or emit the slice once the day has closed."""
        if state.hasTimedOut:
            totals = unpack(state.get)
            state.remove()
            units = totals.units.astype("Int64").where(totals.known > 0)
            yield pd.DataFrame({"code": totals.code, "day": group[0], "orders": totals.orders, "units": units})
            return
        tables = [part[["code", "orders", "known", "units"]] for part in parts]
        if state.exists:
            tables.append(unpack(state.get))
        state.update(pack(pd.concat(tables).groupby("code", as_index=False, sort=False).sum()))
        last_landing = group[0] - dt.date(1970, 1, 1) + dt.timedelta(days=max_delay_days)
        state.setTimeoutTimestamp(last_landing // dt.timedelta(milliseconds=1))

    clock = F.least("landed", F.lit(LAST_LANDING).cast("timestamp"))
    once = counted.withColumn("landed", clock).withWatermark("landed", ARRIVAL_SLACK).dropDuplicatesWithinWatermark(key)
    return (
        once.select(
            "day", F.pmod(F.xxhash64("code"), F.lit(SLICES)).alias("slice"), "code", "landed", F.lit(1).cast("bigint").alias("orders"),
            F.col("units").isNotNull().cast("bigint").alias("known"), F.coalesce("units", F.lit(0)).alias("units"),
        )
        .groupBy("day", "slice")
        .applyInPandasWithState(add_up, UNITS_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )


# DuckDB statement of the stream's final result, over the raw tables.
ORDER_UNITS_WITH_LATENESS_SQL = with_tables(r"""
SELECT code, day, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units FROM (
  SELECT o.code, CAST(o.timestamp AS DATE) AS day, o.units,
         CAST(strptime(regexp_extract(o.source_file, 'logs/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS landed
  FROM (SELECT DISTINCT source_file, line_no, trace_id, timestamp, transaction_type, code, units FROM parsed_orders) o
  WHERE o.timestamp IS NOT NULL AND o.code IS NOT NULL
) WHERE landed <= day + 2 GROUP BY code, day""")
