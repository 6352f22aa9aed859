"""The denormalised trade fact table: one row per completed, priced order.

Joins run price first, on (code, date), then the catalog on code. The (code, date) key spreads a
product that dominates trading over all its days, so neither join depends on one hot key. No join
is forced to broadcast: adaptive execution switches a join to broadcast only when the measured size
of a side is under the configured threshold, and otherwise keeps the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.operators.catalog import PRODUCT_ATTRIBUTE_COLUMNS
from cellarbook.operators.traces import order_of_message
from cellarbook.tables_sql import with_tables

TRADE_FACT_COLUMNS = (
    ["trace_id", "code", "transaction_type", "units"]
    + PRODUCT_ATTRIBUTE_COLUMNS
    + ["price_usd", "date"]
)
TRADE_COLUMNS = ["trace_id", "code", "transaction_type", "units", "date"]
MAX_TRACE_ID_LENGTH = 16


def completed_trades(clean: DataFrame, max_trace_id_length: int = MAX_TRACE_ID_LENGTH) -> DataFrame:
    """Clean rows whose details is exactly COMPLETED, with a trace id of at most 16 characters.

    A trace with two distinct orders, or COMPLETED under two message types, gives several rows.
    """
    return clean.where(
        (F.col("details") == "COMPLETED")
        & F.col("trace_id").isNotNull()
        & (F.length("trace_id") <= max_trace_id_length)
    )


def trades_of_messages(rows: DataFrame, time: str = "timestamp", max_trace_id_length: int = MAX_TRACE_ID_LENGTH) -> DataFrame:
    """:func:`completed_trades` of the cleaned log in TRADE_COLUMNS, from typed log rows or distinct messages.

    One pass gives each trace its latest time, its distinct orders and the message types it was completed
    under; no other message is moved. Repeated rows change nothing.
    """
    traces = (
        rows.where(F.length("trace_id") <= max_trace_id_length)
        .select(
            "trace_id", F.col(time).alias("time"), order_of_message().alias("order"),
            F.when(F.col("details") == "COMPLETED", F.struct("message_type")).alias("completed"),
        )
        .groupBy("trace_id")
        .agg(F.max("time").alias("time"), F.collect_set("order").alias("orders"), F.collect_set("completed").alias("completed"))
    )
    each = traces.where((F.size("orders") > 0) & (F.size("completed") > 0)).select(
        "trace_id", F.to_date("time").alias("date"), "completed", F.inline("orders")
    )
    return each.select(*TRADE_COLUMNS, F.explode("completed")).select(*TRADE_COLUMNS)


def trade_fact(clean: DataFrame, flat_skus: DataFrame, daily: DataFrame) -> DataFrame:
    """Completed trades with the day's price and every catalog listing of their code.

    Trades before a product's first quote, after its last covered day or on a day whose quote has
    a null price drop out; a code listed n times in the catalog gives n rows.
    """
    return price_trades(completed_trades(clean).select(TRADE_COLUMNS), flat_skus, daily)


def price_trades(trades: DataFrame, flat_skus: DataFrame, daily: DataFrame) -> DataFrame:
    """The fact rows of ``trades`` (:func:`completed_trades` in TRADE_COLUMNS)."""
    return with_price_and_listing(trades, flat_skus, daily).select(*TRADE_FACT_COLUMNS)


def with_price_and_listing(trades: DataFrame, flat_skus: DataFrame, daily: DataFrame) -> DataFrame:
    """``trades`` that have a price on their day, once for every catalog listing of their code."""
    prices = daily.where(F.col("price_usd").isNotNull()).select("code", "date", "price_usd")
    priced = trades.join(prices, ["code", "date"])
    listings = flat_skus.where(F.col("code").isNotNull()).select(
        "code", *PRODUCT_ATTRIBUTE_COLUMNS
    )
    return priced.join(listings, "code")


def unpriced_trades(clean: DataFrame, flat_skus: DataFrame, kept: DataFrame, daily: DataFrame) -> DataFrame:
    """Completed trades of listed products that the fact table loses for want of a price.

    Reasons, first that applies: no_date, no_quotes, before_first, after_last, null_price. These
    rows and the fact rows together are all completed, listed trades.
    """
    listings = flat_skus.where(F.col("code").isNotNull()).select("code")
    candidates = completed_trades(clean).select(
        "trace_id", "code", "transaction_type", "units", "date"
    ).join(listings, "code")
    span = kept.groupBy("code").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    day_price = daily.select("code", "date", F.col("price_usd").alias("_price"), F.lit(True).alias("_covered"))
    joined = candidates.join(span, "code", "left").join(day_price, ["code", "date"], "left")
    reason = (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("_first").isNull(), "no_quotes")
        .when(F.col("date") < F.col("_first"), "before_first")
        .when(F.col("date") > F.col("_last"), "after_last")
        .when(F.col("_price").isNull(), "null_price")
    )
    return joined.select(
        "trace_id", "code", "transaction_type", "units", "date", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def listed_trades(clean: DataFrame, flat_skus: DataFrame) -> DataFrame:
    """Completed trades, once for every catalog listing of their code, priced or not."""
    trades = completed_trades(clean).select("trace_id", "code", "transaction_type", "units", "date")
    return trades.join(flat_skus.where(F.col("code").isNotNull()).select("code"), "code")


def prices_as_of(days: DataFrame, kept: DataFrame) -> DataFrame:
    """The last known price on or before each (code, date) of ``days``: price_usd and the day it was quoted.

    A backward as-of join on the quotes themselves: each product's quotes and asked days are laid in one
    line by date and every asked day takes the last quote before it. No quote is spread over the days it
    holds. A product has at most one quote and one asked day per calendar day, which bounds each line.
    """
    quotes = kept.where(F.col("price_usd").isNotNull()).select(
        "code", F.col("day").alias("date"), F.struct("price_usd", F.col("day").alias("price_day")).alias("quote"), F.lit(False).alias("asked")
    )
    asked = days.where(F.col("date").isNotNull()).select("code", "date").distinct().select(
        "code", "date", F.lit(None).cast(quotes.schema["quote"].dataType).alias("quote"), F.lit(True).alias("asked")
    )
    line = Window.partitionBy("code").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = quotes.unionByName(asked).withColumn("quote", F.last("quote", ignorenulls=True).over(line))
    return found.where("asked").select("code", "date", "quote.price_usd", "quote.price_day")


def value_trades_as_of(trades: DataFrame, kept: DataFrame) -> DataFrame:
    """Every trade valued at the last known price on or before its day, however old the quote is.

    ``trades`` are :func:`listed_trades`, read twice here, so store them first. Prices come back to the
    trades by code and day, which spreads a busy product over its days.
    """
    priced = trades.join(prices_as_of(trades, kept), ["code", "date"], "left")
    return priced.select(
        "trace_id", "code", "transaction_type", "units", "date", "price_usd", "price_day",
        F.date_diff("date", "price_day").alias("age_days"), (F.col("units") * F.col("price_usd")).alias("trade_value"),
    )


VALUE_TRADES_AS_OF_SQL = with_tables("""
SELECT t.trace_id, t.code, t.transaction_type, t.units, t.date, q.price_usd, q.day AS price_day,
       CAST(t.date - q.day AS INTEGER) AS age_days, t.units * q.price_usd AS trade_value
FROM (SELECT c.* FROM trade_candidates c JOIN flat_skus s ON c.code = s.code) t
ASOF LEFT JOIN (SELECT * FROM kept_quotes WHERE price_usd IS NOT NULL) q ON t.code = q.code AND t.date >= q.day""")


# DuckDB statement of the unpriced trades, over the raw tables.
UNPRICED_TRADES_SQL = with_tables("""
SELECT trace_id, code, transaction_type, units, date, reason FROM (
  SELECT c.trace_id, c.code, c.transaction_type, c.units, c.date,
         CASE WHEN c.date IS NULL THEN 'no_date'
              WHEN q.first_day IS NULL THEN 'no_quotes'
              WHEN c.date < q.first_day THEN 'before_first'
              WHEN c.date > q.last_day THEN 'after_last'
              WHEN p.price_usd IS NULL THEN 'null_price' END AS reason
  FROM trade_candidates c
  JOIN flat_skus s ON c.code = s.code
  LEFT JOIN (SELECT code, min(day) AS first_day, max(day) AS last_day FROM kept_quotes GROUP BY code) q
    ON c.code = q.code
  LEFT JOIN daily_prices p ON c.code = p.code AND c.date = p.date
) WHERE reason IS NOT NULL""")
