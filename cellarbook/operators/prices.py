"""Daily market prices from irregular quotes.

Quotes arrive daily to yearly and sometimes twice a day. Each product keeps one quote per day (the
latest, which corrects earlier ones), and each kept quote holds from its day until the day before
the product's next kept day. The product's last quote covers its own day, or runs to a given end
date when one is asked for.

Scale: the per-day reduction is a partial aggregation, so a product quoted far more often than the
others never lands whole in one task. After it, a product has at most one row per calendar day,
which bounds every per-product window by the length of the calendar rather than by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.parsing import nanos_to_timestamp, quote_code
from cellarbook.tables_sql import with_tables

DAILY_PRICE_COLUMNS = ["code", "date", "price_usd", "quote_id", "quote_time"]
INTERVAL_COLUMNS = ["code", "valid_from", "valid_to", "price_usd", "quote_id", "quote_time"]


def usable_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Quotes with a product code and a time, with their microsecond time and UTC day.

    A malformed quote id gives a null code and the quote is dropped, rather than pooling all bad
    ids into one false price series.
    """
    return (
        raw_quotes.select(
            "timestamp", "quote_id", "price_usd", quote_code(F.col("quote_id")).alias("code")
        )
        .where(F.col("code").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("quote_time", nanos_to_timestamp("timestamp"))
        .withColumn("day", F.to_date("quote_time"))
    )


def kept_quotes(raw_quotes: DataFrame) -> DataFrame:
    """One quote per (code, day): greatest nanosecond time, then quote_id, then price, nulls last.

    Columns: code, day, price_usd, quote_id, quote_time.
    """
    # Struct order compares field by field and sorts a null field first, so max() picks the
    # greatest time, then id, then a non-null price over a null one.
    best = F.max(F.struct("timestamp", "quote_id", "price_usd", "quote_time")).alias("best")
    return (
        usable_quotes(raw_quotes)
        .groupBy("code", "day")
        .agg(best)
        .select("code", "day", "best.price_usd", "best.quote_id", "best.quote_time")
    )


def quote_intervals(kept: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Validity interval of each kept quote: its day through the day before the next kept day.

    The product's last quote covers its own day, or through ``through`` when that is later.
    Intervals of one product never overlap and valid_to >= valid_from always holds.
    """
    by_day = Window.partitionBy("code").orderBy("day")
    next_day = F.lead("day").over(by_day)
    last_end = F.col("day") if through is None else F.greatest(F.col("day"), F.lit(through))
    return kept.select(
        "code",
        F.col("day").alias("valid_from"),
        F.coalesce(F.date_sub(next_day, 1), last_end).alias("valid_to"),
        "price_usd",
        "quote_id",
        "quote_time",
    )


def expand_intervals(intervals: DataFrame) -> DataFrame:
    """One row per covered (code, date) of each interval."""
    return intervals.select(
        "code",
        F.explode(F.sequence("valid_from", "valid_to")).alias("date"),
        "price_usd",
        "quote_id",
        "quote_time",
    )


def daily_prices(raw_quotes: DataFrame, through: dt.date | None = None) -> DataFrame:
    """One price row per product and covered day; see the module notes for the rules."""
    return expand_intervals(quote_intervals(kept_quotes(raw_quotes), through))


def latest_quotes(kept: DataFrame) -> DataFrame:
    """Each product's kept quote of its latest day (there is one kept quote per day)."""
    latest = F.max_by(F.struct("price_usd", "quote_id", "quote_time"), F.col("day")).alias("q")
    return kept.groupBy("code").agg(F.max("day").alias("date"), latest).select(
        "code", "date", "q.price_usd", "q.quote_id", "q.quote_time"
    )


def daily_prices_with_restore_gap(raw_quotes: DataFrame) -> DataFrame:
    """Daily prices as a restore step that matches last quotes on the date alone produces.

    Covering rows (quotes that have a next quote, expanded) are all kept. A product's last quote
    keeps its own-day row only when no product has a covering row on that date. The result is a
    subset of :func:`daily_prices` that differs only in last-quote rows.
    """
    intervals = quote_intervals(kept_quotes(raw_quotes)).withColumn(
        "is_last",
        F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from")).isNull(),
    )
    covering = expand_intervals(intervals.where(~F.col("is_last")))
    last = intervals.where(F.col("is_last")).select(
        "code", F.col("valid_from").alias("date"), "price_usd", "quote_id", "quote_time"
    )
    # The set of covered dates is bounded by the calendar, not by the number of products.
    covered_dates = covering.select("date").distinct()
    return covering.unionByName(last.join(covered_dates, "date", "left_anti"))


# ---- DuckDB statements of what each price table holds, over the raw tables -------------------

LATEST_QUOTES_SQL = with_tables("""
SELECT code, day AS date, price_usd, quote_id, quote_time FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY day DESC) AS rn FROM kept_quotes
) WHERE rn = 1""")

DAILY_PRICES_THROUGH_SQL = with_tables("""
SELECT code, CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS date,
       price_usd, quote_id, quote_time
FROM (SELECT code, day AS valid_from,
             coalesce(CAST(lead(day) OVER (PARTITION BY code ORDER BY day) - 1 AS DATE),
                      greatest(day, DATE '2024-12-31')) AS valid_to,
             price_usd, quote_id, quote_time FROM kept_quotes)""")

DAILY_PRICES_RESTORE_GAP_SQL = with_tables(extra="""
marked AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) IS NULL AS is_last FROM quote_intervals
),
covering AS (
  SELECT code, CAST(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)) AS DATE) AS date,
         price_usd, quote_id, quote_time FROM marked WHERE NOT is_last
)""", select="""
SELECT * FROM covering
UNION ALL
SELECT code, valid_from AS date, price_usd, quote_id, quote_time FROM marked m
WHERE is_last AND NOT EXISTS (SELECT 1 FROM covering c WHERE c.date = m.valid_from)""")
