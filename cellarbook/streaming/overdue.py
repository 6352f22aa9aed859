"""Alerts for orders without a final status some days after they landed.

Each trace keeps the day its order landed and the day its first final status landed. Traces are dealt into a
fixed number of groups, and a group's timer waits for the day after the earliest due day in it. The stream's
clock is the landing day of any line, so a timer also fires when nothing arrives for its own traces. Traces
keep their two days after the decision: a status that landed before the order counts, and a repeated order
line must not start the clock again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellarbook.functions.parsing import landing_day
from cellarbook.operators.traces import FAILED_STATUSES
from cellarbook.sources.logs import parse_log_lines
from cellarbook.streaming.frames import STATE_SCHEMA, pack, unpack
from cellarbook.tables_sql import with_tables

MAX_DAYS = 3
ALERT_SCHEMA = "trace_id string, order_day date, due_day date"
#: Days are counted from 1970-01-01; this one stands for "not yet".
NEVER = 2**31 - 1
DAY_MS = 86_400_000
#: Groups that all traces are dealt into; fixed for the life of a checkpoint.
GROUPS = 256


def _final() -> Column:
    return F.col("details").isin("COMPLETED", *FAILED_STATUSES)


def overdue_orders(lines: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Traces whose due day lies before the latest landing day and that had no final status by then.

    Columns trace_id, order_day and due_day. Takes a stream of raw log lines in landing order, or a table of
    them, which gives the rows that the stream has emitted at its end. Lines without a landing day take no part.
    """
    typed = parse_log_lines(lines).withColumn("landed", landing_day(F.col("source_file")))
    day = F.unix_date("landed")
    order_day = F.coalesce(F.min(F.when(F.col("message_type") == "ORDER", day)), F.lit(NEVER))
    if not lines.isStreaming:
        traces = typed.where(F.col("trace_id").isNotNull()).groupBy("trace_id").agg(
            order_day.alias("ordered"), F.coalesce(F.min(F.when(_final(), day)), F.lit(NEVER)).alias("final")
        )
        due = F.col("ordered").cast("bigint") + max_days
        late = traces.join(F.broadcast(typed.agg(F.max(day).alias("latest")))).where((due < F.col("latest")) & (F.col("final") > due))
        return late.select("trace_id", F.date_from_unix_date("ordered").alias("order_day"), F.date_from_unix_date(due.cast("int")).alias("due_day"))

    def follow(key: tuple[int], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add a batch's days to a group's traces, and alert on those whose due day has passed."""
        traces = unpack(state.get) if state.exists else None
        if not state.hasTimedOut:
            tables = [part[["trace_id", "ordered", "final", "undecided"]] for part in parts]
            traces = pd.concat([traces, *tables]).groupby("trace_id", as_index=False, sort=False).min()
        due = traces.ordered.astype("int64") + max_days
        waiting = (traces.ordered < NEVER) & traces.undecided & (traces.final > due)
        over = waiting & ((due + 1) * DAY_MS <= state.getCurrentWatermarkMs())
        traces["undecided"] &= ~over
        state.update(pack(traces))
        if (waiting & ~over).any():
            state.setTimeoutTimestamp(int(due[waiting & ~over].min() + 1) * DAY_MS)
        if over.any():
            order_day, due_day = (pd.to_datetime(days[over], unit="D").dt.date for days in (traces.ordered, due))
            yield pd.DataFrame({"trace_id": traces.trace_id[over], "order_day": order_day, "due_day": due_day})

    # Lines count as landed at noon and the clock runs an hour late, so more files of a day are never late.
    clock = typed.withColumn("noon", F.timestamp_seconds(day * 86_400 + 43_200)).withWatermark("noon", "1 hour")
    is_order = F.coalesce(F.col("message_type") == "ORDER", F.lit(False))
    is_final = F.coalesce(_final(), F.lit(False))
    # The condition names the clock's column, so that it is applied after the clock has seen every line.
    told = clock.where(F.when(F.col("noon").isNotNull(), F.col("trace_id").isNotNull() & (is_order | is_final)))
    return (
        told.select(
            F.pmod(F.xxhash64("trace_id"), F.lit(GROUPS)).alias("group"), "trace_id", "noon",
            F.when(is_order, day).otherwise(NEVER).alias("ordered"), F.when(is_final, day).otherwise(NEVER).alias("final"),
            F.lit(True).alias("undecided"),
        )
        .groupBy("group")
        .applyInPandasWithState(follow, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )


def start_overdue_orders(lines: DataFrame, alerts: str, undated: str, checkpoint: str, max_days: int = MAX_DAYS) -> list[StreamingQuery]:
    """Append alerts to the table ``alerts``, and lines whose path has no landing day to the table ``undated``."""
    without_day = lines.where(landing_day(F.col("source_file")).isNull())
    return [
        rows.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        .trigger(availableNow=True).format("parquet").option("path", path).start()
        for name, rows, path in (("alerts", overdue_orders(lines, max_days), alerts), ("undated", without_day, undated))
    ]


# DuckDB statement of the stream's final result, over the raw tables.
OVERDUE_ORDERS_SQL = with_tables(r"""
SELECT trace_id, order_day, CAST(order_day + 3 AS DATE) AS due_day FROM (
  SELECT trace_id, min(landed) FILTER (WHERE message_type = 'ORDER') AS order_day,
         min(landed) FILTER (WHERE details IN ('COMPLETED', 'FAILED', 'CANCELLED', 'REJECTED')) AS final_day
  FROM landed WHERE trace_id IS NOT NULL GROUP BY trace_id)
WHERE order_day + 3 < (SELECT max(landed) FROM landed) AND (final_day IS NULL OR final_day > order_day + 3)""", extra=r"""
landed AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '(^|/)logs/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 2), '%Y/%m/%d') AS DATE) AS landed
  FROM typed_logs)""")
