"""How far log lines that land late change the trade totals of months already closed.

The totals first reported for a month rest on the lines landed by its last day. Building the fact table
anew for every month end would read the log once a month; instead, each trace gets a version for every
month in which lines of it landed, made from its lines so far. A version stands until the next one, and was
reported if it stood when the month it is dated in closed. A trace's last version is what is known now. Most traces have a single version that is both, so their trades are priced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import signed_amount, to_double
from cellarbook.functions.parsing import landing_day
from cellarbook.operators.facts import MAX_TRACE_ID_LENGTH, with_price_and_listing
from cellarbook.operators.traces import order_of_message
from cellarbook.tables_sql import with_tables


def landed_by_month(typed_logs: DataFrame) -> DataFrame:
    """Per trace short enough to be traded and month of landing: latest time, distinct orders, completed message types.

    Only what completes, orders or dates a trace matters, so its other messages serve for their time alone.
    """
    return (
        typed_logs.where(F.length("trace_id") <= MAX_TRACE_ID_LENGTH)
        .select(
            "trace_id", F.trunc(landing_day(F.col("source_file")), "month").alias("landed"), "timestamp",
            order_of_message().alias("order"), F.when(F.col("details") == "COMPLETED", F.struct("message_type")).alias("completed"),
        )
        .groupBy("trace_id", "landed")
        .agg(F.max("timestamp").alias("time"), F.collect_set("order").alias("orders"), F.collect_set("completed").alias("completed"))
    )


def first_and_final_trades(landed: DataFrame) -> DataFrame:
    """Trades with the number of times each was known when its month ended (``first``) and is known now (``final``).

    ``landed`` are :func:`landed_by_month`. Lines without a landing day are not known at any month end. A
    trade whose date changed in between is one row for each date.
    """
    # Versions are months, so a trace has few, however many lines it has.
    months = Window.partitionBy("trace_id").orderBy(F.asc_nulls_last("landed"))
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = landed.select(
        "trace_id", "landed", F.lead("landed").over(months).alias("following"), F.lead(F.lit(True)).over(months).isNull().alias("is_last"),
        F.to_date(F.max("time").over(so_far)).alias("date"),
        F.array_distinct(F.flatten(F.collect_list("orders").over(so_far))).alias("orders"),
        F.size(F.array_distinct(F.flatten(F.collect_list("completed").over(so_far)))).alias("times"),
    )
    closing = F.trunc("date", "month")
    current = (closing >= F.col("landed")) & (F.col("following").isNull() | (closing < F.col("following")))
    versions = versions.withColumn("is_current", F.coalesce(current, F.lit(False))).where(F.col("is_current") | F.col("is_last"))
    version = F.struct("date", "orders", "times")
    reported = F.when(F.col("is_current"), version).when(F.lag("date").over(months) == F.col("date"), F.lag(version).over(months))
    # Times only grow later, so a version dated like the last one comes just before it, and counts with it.
    counted = F.col("is_last") | ~F.lead("date").over(months).eqNullSafe(F.col("date"))
    rows = versions.select("*", reported.alias("reported"), counted.alias("counted")).where("counted")
    trades = rows.select("trace_id", "date", "times", "is_last", "reported", F.explode("orders").alias("order"))
    # An order that landed after the month had ended was not reported with the others.
    first = F.when(F.array_contains("reported.orders", F.col("order")), F.col("reported.times")).otherwise(0)
    final = F.when(F.col("is_last"), F.col("times")).otherwise(0)
    return trades.select("trace_id", "order.*", "date", first.alias("first"), final.alias("final")).where((F.col("first") > 0) | (F.col("final") > 0))


def month_close_restatements(typed_logs: DataFrame, flat_skus: DataFrame, daily: DataFrame) -> DataFrame:
    """Per month: trades, units and cash as known when it ended and as known now, and the traces that differ."""
    # A trade's price and listings follow from its order and date, so both versions share them.
    trades = with_price_and_listing(first_and_final_trades(landed_by_month(typed_logs)), flat_skus, daily)
    amount = signed_amount(F.col("transaction_type"), F.col("units"), F.col("price_usd"))
    versions = ("first", "final")
    return trades.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.sum(v).cast("bigint").alias(f"{v}_trades") for v in versions],
        *[F.coalesce(F.sum(F.col(v) * F.col("units").cast("bigint")), F.lit(0)).cast("bigint").alias(f"{v}_units") for v in versions],
        *[F.coalesce(to_double(F.sum(F.col(v) * amount)), F.lit(0.0)).alias(f"{v}_cash") for v in versions],
        F.count_distinct(F.when(F.col("first") != F.col("final"), F.col("trace_id"))).alias("changed_traces"),
    )


# DuckDB statement of the restatements: the fact table built anew from the lines known at every month end.
MONTH_CLOSE_RESTATEMENTS_SQL = with_tables(r"""
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month,
       CAST(sum(a) AS BIGINT) AS first_trades, CAST(sum(b) AS BIGINT) AS final_trades,
       CAST(coalesce(sum(a * units), 0) AS BIGINT) AS first_units, CAST(coalesce(sum(b * units), 0) AS BIGINT) AS final_units,
       coalesce(sum(a * cash), 0) AS first_cash, coalesce(sum(b * cash), 0) AS final_cash,
       count(DISTINCT trace_id) FILTER (WHERE a <> b) AS changed_traces
FROM (SELECT month, trace_id, code, transaction_type, units, date,
             CASE WHEN transaction_type = 'sell' THEN units * price_usd ELSE -units * price_usd END AS cash,
             count(*) FILTER (WHERE version = 'first') AS a, count(*) FILTER (WHERE version = 'final') AS b
      FROM both_versions GROUP BY ALL)
GROUP BY month""", extra=r"""
landed AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '(^|/)logs/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 2), '%Y/%m/%d') AS DATE) AS landed
  FROM typed_logs),
closes AS (SELECT DISTINCT date_trunc('month', timestamp)::DATE AS month FROM typed_logs WHERE timestamp IS NOT NULL),
known AS (SELECT c.month, l.* FROM closes c JOIN landed l ON l.landed < c.month + INTERVAL 1 MONTH WHERE l.trace_id IS NOT NULL),
first_orders AS (
  SELECT DISTINCT k.month, k.trace_id, o.transaction_type, o.code, o.units
  FROM known k JOIN parsed_orders o ON k.source_file = o.source_file AND k.line_no = o.line_no),
first_clean AS (
  SELECT DISTINCT m.month, m.trace_id, m.message_type, o.transaction_type, o.code, o.units, t.date
  FROM known m JOIN first_orders o ON m.month = o.month AND m.trace_id = o.trace_id
  JOIN (SELECT month, trace_id, CAST(max(timestamp) AS DATE) AS date FROM known GROUP BY ALL) t
    ON m.month = t.month AND m.trace_id = t.trace_id
  WHERE m.details = 'COMPLETED' AND length(m.trace_id) <= 16 AND date_trunc('month', t.date) = m.month),
both_versions AS (
  SELECT 'first' AS version, c.month, c.trace_id, c.code, c.transaction_type, c.units, c.date, p.price_usd
  FROM first_clean c JOIN flat_skus s ON c.code = s.code JOIN daily_prices p ON c.code = p.code AND c.date = p.date
  WHERE p.price_usd IS NOT NULL
  UNION ALL
  SELECT 'final', CAST(date_trunc('month', date) AS DATE), trace_id, code, transaction_type, units, date, price_usd FROM trade_fact)""")
