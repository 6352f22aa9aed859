"""Stock movements, balances and reconciliation against opening stock.

A sale (side exactly `sell`) removes units and every other side adds them. Opening stock is one
row per product code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import signed_units
from cellarbook.tables_sql import with_tables


def net_inventory(trades: DataFrame) -> DataFrame:
    """Net units moved per code; null units are skipped and an all-null code totals null."""
    return trades.groupBy("code").agg(
        F.sum(signed_units(F.col("transaction_type"), F.col("units"))).alias("total")
    )


def reconcile_stock(opening: DataFrame, net: DataFrame) -> DataFrame:
    """Per opening-stock row: net units (0 when absent), closing units and whether it is >= 0."""
    return (
        opening.join(net, "code", "left")
        .select("code", "opening_units", F.coalesce("total", F.lit(0)).cast("bigint").alias("net_units"))
        .withColumn("closing_units", F.col("opening_units") + F.col("net_units"))
        .withColumn("is_ok", F.col("closing_units") >= 0)
    )


def stock_shortfalls(opening: DataFrame, net: DataFrame) -> DataFrame:
    """Codes of opening stock or of trades whose closing units are negative."""
    both = opening.join(net, "code", "full_outer").select(
        "code",
        F.coalesce("opening_units", F.lit(0)).cast("bigint").alias("opening_units"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("net_units"),
    )
    closing = both.withColumn("closing_units", F.col("opening_units") + F.col("net_units"))
    return closing.where(F.col("closing_units") < 0)


def running_inventory_daily(trades: DataFrame, opening: DataFrame) -> DataFrame:
    """Units on hand per product at the end of each day it moves.

    Movements are aggregated per (code, date) first, so each product's window holds one row per
    trading day, bounded by the calendar however busy the product is.
    """
    moves = (
        trades.where(F.col("units").isNotNull())
        .groupBy("code", "date")
        .agg(F.sum(signed_units(F.col("transaction_type"), F.col("units"))).alias("day_net"))
    )
    to_date = Window.partitionBy("code").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = opening.select("code", "opening_units")
    return (
        moves.join(start, "code", "left")
        .select(
            "code",
            "date",
            "day_net",
            (F.coalesce("opening_units", F.lit(0)) + F.sum("day_net").over(to_date)).alias("on_hand"),
        )
    )


def stock_value_daily(running: DataFrame, daily: DataFrame) -> DataFrame:
    """Units on hand per product at the end of each trading day, valued at that day's price.

    Both sides hold at most one row per (code, date), so the join on (code, date) spreads a busy
    product over its days. price_usd and value are null on days without a priced daily row.
    """
    prices = daily.select("code", "date", "price_usd")
    return running.join(prices, ["code", "date"], "left").select(
        "code", "date", "on_hand", "price_usd", (F.col("on_hand") * F.col("price_usd")).alias("value")
    )


def first_shortfall_day(running: DataFrame) -> DataFrame:
    """For each product that ever goes below zero: the first such day, its depth, and the minimum."""
    negative = F.col("on_hand") < 0
    return (
        running.groupBy("code")
        .agg(
            F.min(F.when(negative, F.struct("date", "on_hand"))).alias("_first"),
            F.min("on_hand").alias("min_on_hand"),
        )
        .where(F.col("_first").isNotNull())
        .select("code", "_first.date", "_first.on_hand", "min_on_hand")
    )


def closing_stock_value(reconciled: DataFrame, daily: DataFrame) -> DataFrame:
    """Closing units of each reconciled product valued at its latest non-null daily price."""
    last_price = (
        daily.where(F.col("price_usd").isNotNull())
        .groupBy("code")
        .agg(F.max_by(F.struct("date", "price_usd"), "date").alias("_p"))
        .select("code", F.col("_p.date").alias("price_date"), F.col("_p.price_usd").alias("last_price"))
    )
    return reconciled.join(last_price, "code", "left").select(
        "code",
        "closing_units",
        "price_date",
        "last_price",
        (F.col("closing_units") * F.col("last_price")).alias("value"),
    )


# ---- DuckDB statements of what each inventory report returns, over the raw tables ------------

_NET = """(SELECT code, CAST(sum(CASE WHEN transaction_type = 'sell' THEN -units ELSE units END) AS BIGINT) AS total
           FROM trade_fact GROUP BY code)"""

NET_INVENTORY_SQL = with_tables(f"SELECT * FROM {_NET}")

RECONCILE_STOCK_SQL = with_tables(f"""
SELECT o.code, o.opening_units, coalesce(n.total, 0) AS net_units,
       o.opening_units + coalesce(n.total, 0) AS closing_units,
       o.opening_units + coalesce(n.total, 0) >= 0 AS is_ok
FROM opening_stock o LEFT JOIN {_NET} n ON o.code = n.code""")

STOCK_SHORTFALLS_SQL = with_tables(f"""
SELECT * FROM (
  SELECT coalesce(o.code, n.code) AS code, coalesce(o.opening_units, 0) AS opening_units,
         coalesce(n.total, 0) AS net_units, coalesce(o.opening_units, 0) + coalesce(n.total, 0) AS closing_units
  FROM opening_stock o FULL OUTER JOIN {_NET} n ON o.code = n.code
) WHERE closing_units < 0""")

_RUNNING = """(
  SELECT m.code, m.date, m.day_net,
         CAST(coalesce(o.opening_units, 0) + sum(m.day_net) OVER (PARTITION BY m.code ORDER BY m.date) AS BIGINT) AS on_hand
  FROM (SELECT code, date, CAST(sum(CASE WHEN transaction_type = 'sell' THEN -units ELSE units END) AS BIGINT) AS day_net
        FROM trade_fact WHERE units IS NOT NULL GROUP BY code, date) m
  LEFT JOIN opening_stock o ON m.code = o.code
)"""

RUNNING_INVENTORY_DAILY_SQL = with_tables(f"SELECT * FROM {_RUNNING}")

STOCK_VALUE_DAILY_SQL = with_tables(f"""
SELECT r.code, r.date, r.on_hand, p.price_usd, r.on_hand * p.price_usd AS value
FROM {_RUNNING} r LEFT JOIN daily_prices p ON r.code = p.code AND r.date = p.date""")

FIRST_SHORTFALL_DAY_SQL = with_tables(f"""
SELECT code, min(date) FILTER (WHERE on_hand < 0) AS date,
       arg_min(on_hand, date) FILTER (WHERE on_hand < 0) AS on_hand, min(on_hand) AS min_on_hand
FROM {_RUNNING} GROUP BY code HAVING count(*) FILTER (WHERE on_hand < 0) > 0""")

CLOSING_STOCK_VALUE_SQL = with_tables(f"""
SELECT r.code, r.closing_units, p.price_date, p.last_price, r.closing_units * p.last_price AS value
FROM (SELECT o.code, o.opening_units + coalesce(n.total, 0) AS closing_units
      FROM opening_stock o LEFT JOIN {_NET} n ON o.code = n.code) r
LEFT JOIN (SELECT code, max(date) AS price_date, arg_max(price_usd, date) AS last_price
           FROM daily_prices WHERE price_usd IS NOT NULL GROUP BY code) p ON r.code = p.code""")
