"""Nothing disappears unnoticed, and nothing counts twice: traces, log files and orders accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.parsing import landing_day
from cellarbook.operators.facts import MAX_TRACE_ID_LENGTH
from cellarbook.operators.traces import ORDER_COLUMNS
from cellarbook.tables_sql import with_tables

MAX_SECONDS = 3600
#: Orders are compared within days, and with the end of the day before.
BUCKET_SECONDS = 86_400


def account_for_every_trace(typed_logs: DataFrame, orders: DataFrame, fact: DataFrame, flat_skus: DataFrame) -> DataFrame:
    """One row per trace id, null included: its log lines, its trades, and what became of it.

    Outcomes, the first that applies: no_trace_id, traded, no_order, not_completed, long_trace_id,
    unknown_product, unpriced. Each input is reduced to one row per trace before they are joined.
    """
    lines = typed_logs.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.coalesce(F.col("message_type") == "ORDER", F.lit(False))).alias("_ordered"),
        F.max(F.coalesce(F.col("details") == "COMPLETED", F.lit(False))).alias("_completed"),
    )
    trades = fact.groupBy("trace_id").agg(F.count(F.lit(1)).alias("_trades"))
    known = orders.select("trace_id", "code").distinct().join(flat_skus.select("code"), "code", "left_semi")
    known = known.select("trace_id").distinct().withColumn("_known", F.lit(True))
    joined = lines.join(trades, "trace_id", "left").join(known, "trace_id", "left")
    outcome = (
        F.when(F.col("trace_id").isNull(), "no_trace_id")
        .when(F.col("_trades").isNotNull(), "traded")
        .when(~F.col("_ordered"), "no_order")
        .when(~F.col("_completed"), "not_completed")
        .when(F.length("trace_id") > MAX_TRACE_ID_LENGTH, "long_trace_id")
        .when(F.col("_known").isNull(), "unknown_product")
        .otherwise("unpriced")
    )
    return joined.select("trace_id", outcome.alias("outcome"), "lines", F.coalesce("_trades", F.lit(0)).cast("bigint").alias("trades"))


def missing_log_days(lines: DataFrame) -> DataFrame:
    """Unbroken runs of days without a file, per collector, up to the latest landing day of any collector.

    A collector is the name of its files. Lines whose path has no landing day take no part.
    """
    collector = F.substring_index("source_file", "/", -1).alias("collector")
    days = lines.select(collector, landing_day(F.col("source_file")).alias("day")).where(F.col("day").isNotNull()).distinct()
    latest = F.broadcast(days.agg(F.date_add(F.max("day"), 1).alias("_end")))
    following = F.lead("day").over(Window.partitionBy("collector").orderBy("day"))
    gaps = days.withColumn("_next", following).join(latest).withColumn("_next", F.coalesce("_next", "_end"))
    missing = F.date_diff("_next", "day") - 1
    return gaps.where(missing > 0).select(
        "collector", F.date_add("day", 1).alias("missing_from"), F.date_sub("_next", 1).alias("missing_to"), missing.alias("days")
    )


def suspected_double_bookings(orders: DataFrame, fact: DataFrame, max_seconds: int = MAX_SECONDS) -> DataFrame:
    """Traded orders that repeat another trace's side, product and units within ``max_seconds`` of it.

    Each order is compared with the one just before it. Orders are lined up by day, so that a busy product
    with a common number of units fills no single task; the last ``max_seconds`` of a day are also laid before
    the next one.
    """
    key = ["trace_id", *ORDER_COLUMNS]
    times = orders.where(F.col("timestamp").isNotNull()).groupBy(*key).agg(F.min("timestamp").alias("order_time"))
    traded = fact.select(*key).dropna().distinct().join(times, key)
    width = max(BUCKET_SECONDS, max_seconds)
    second = F.unix_seconds("order_time")
    own, later = F.floor(second / width), F.floor((second + max_seconds) / width)
    placed = traded.select("*", F.explode(F.array_distinct(F.array(own, later))).alias("_bucket"), own.alias("_own"))
    line = Window.partitionBy(*ORDER_COLUMNS, "_bucket").orderBy("order_time", "trace_id")
    before = F.lag(F.struct("trace_id", "order_time")).over(line)
    gap = second - F.unix_seconds("_before.order_time")
    return placed.withColumn("_before", before).where((F.col("_bucket") == F.col("_own")) & (gap <= max_seconds)).select(
        *["trace_id", "transaction_type", "code", "units", "order_time"], F.col("_before.trace_id").alias("earlier_trace_id"), gap.alias("gap_seconds")
    )


# ---- DuckDB statements of what each report returns, over the raw tables ----------------------

ACCOUNT_FOR_EVERY_TRACE_SQL = with_tables("""
SELECT trace_id, CASE WHEN trace_id IS NULL THEN 'no_trace_id' WHEN trades > 0 THEN 'traded' WHEN NOT ordered THEN 'no_order'
                      WHEN NOT completed THEN 'not_completed' WHEN length(trace_id) > 16 THEN 'long_trace_id'
                      WHEN trace_id NOT IN (SELECT o.trace_id FROM parsed_orders o JOIN flat_skus s ON o.code = s.code WHERE o.trace_id IS NOT NULL)
                      THEN 'unknown_product' ELSE 'unpriced' END AS outcome, lines, trades
FROM (SELECT l.trace_id, count(*) AS lines, bool_or(coalesce(message_type = 'ORDER', false)) AS ordered,
             bool_or(coalesce(details = 'COMPLETED', false)) AS completed, coalesce(any_value(t.n), 0) AS trades
      FROM typed_logs l LEFT JOIN (SELECT trace_id, count(*) AS n FROM trade_fact GROUP BY trace_id) t ON l.trace_id = t.trace_id
      GROUP BY l.trace_id)""")

MISSING_LOG_DAYS_SQL = r"""
WITH files AS (
  SELECT DISTINCT regexp_extract(source_file, '[^/]*$') AS collector,
         CAST(try_strptime(regexp_extract(source_file, '(^|/)logs/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 2), '%Y/%m/%d') AS DATE) AS day
  FROM log_lines),
missing AS (
  SELECT c.collector, CAST(d.day AS DATE) AS day
  FROM (SELECT collector, min(day) AS first FROM files WHERE day IS NOT NULL GROUP BY collector) c,
       generate_series(c.first, (SELECT max(day) FROM files), INTERVAL 1 DAY) d(day)
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.collector = c.collector AND f.day = d.day))
SELECT collector, min(day) AS missing_from, max(day) AS missing_to, CAST(count(*) AS INTEGER) AS days
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY collector ORDER BY day) AS INTEGER) AS run FROM missing) GROUP BY collector, run"""

SUSPECTED_DOUBLE_BOOKINGS_SQL = with_tables("""
SELECT trace_id, transaction_type, code, units, order_time, earlier_trace_id, CAST(epoch(order_time) - epoch(earlier) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(trace_id) OVER w AS earlier_trace_id, lag(order_time) OVER w AS earlier
      FROM (SELECT o.trace_id, o.transaction_type, o.code, o.units, min(o.timestamp) AS order_time
            FROM parsed_orders o JOIN (SELECT DISTINCT trace_id, transaction_type, code, units FROM trade_fact) f
              ON o.trace_id = f.trace_id AND o.transaction_type = f.transaction_type AND o.code = f.code AND o.units = f.units
            WHERE o.timestamp IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY transaction_type, code, units ORDER BY order_time, trace_id))
WHERE epoch(order_time) - epoch(earlier) <= 3600""")
