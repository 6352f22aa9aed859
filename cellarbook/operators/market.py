"""Market price analytics over kept quotes and daily prices.

Daily prices hold at most one row per product and day, so every per-product window here is
bounded by the calendar, not by how often a product trades or is quoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.tables_sql import with_tables


def monthly_price_stats(daily: DataFrame) -> DataFrame:
    """Monthly low, high, mean and closing price per product over priced days."""
    priced = daily.where(F.col("price_usd").isNotNull())
    return (
        priced.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("code", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("days_priced"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.avg("price_usd").alias("avg_price"),
            F.max_by("price_usd", "date").alias("last_price"),
        )
    )


def daily_price_returns(daily: DataFrame) -> DataFrame:
    """Relative change from the previous calendar day, where both days have a non-zero price."""
    usable = daily.where(F.col("price_usd").isNotNull() & (F.col("price_usd") != 0))
    by_day = Window.partitionBy("code").orderBy("date")
    with_prev = usable.select(
        "code",
        "date",
        "price_usd",
        F.lag("date").over(by_day).alias("_prev_date"),
        F.lag("price_usd").over(by_day).alias("prev_price"),
    )
    return with_prev.where(F.col("_prev_date") == F.date_sub("date", 1)).select(
        "code", "date", "price_usd", "prev_price", (F.col("price_usd") / F.col("prev_price") - 1).alias("ret")
    )


def monthly_price_volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation of daily log returns per product and month (two returns at least)."""
    logs = returns.where((F.col("price_usd") > 0) & (F.col("prev_price") > 0)).select(
        "code",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.ln(F.col("price_usd") / F.col("prev_price")).alias("log_ret"),
    )
    return (
        logs.groupBy("code", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("log_ret").alias("volatility"))
        .where(F.col("n") >= 2)
    )


def stale_prices(kept: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), max_age_days: int = 30) -> DataFrame:
    """Products whose latest priced quote on or before ``as_of`` is older than ``max_age_days``."""
    priced = kept.where(F.col("price_usd").isNotNull() & (F.col("day") <= F.lit(as_of)))
    latest = priced.groupBy("code").agg(
        F.max("day").alias("last_quote_day"), F.max_by("price_usd", "day").alias("last_price")
    )
    return latest.withColumn("age_days", F.datediff(F.lit(as_of), F.col("last_quote_day"))).where(
        F.col("age_days") > max_age_days
    )


def quote_coverage(kept: DataFrame) -> DataFrame:
    """Span and density of each product's kept quotes."""
    return (
        kept.groupBy("code")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("quote_days"),
            F.count(F.when(F.col("price_usd").isNull(), 1)).alias("null_price_days"),
        )
        .withColumn(
            "mean_gap_days",
            F.when(
                F.col("quote_days") > 1,
                F.datediff("last_day", "first_day") / (F.col("quote_days") - 1),
            ),
        )
    )


def price_corrections(usable: DataFrame) -> DataFrame:
    """Product-days quoted more than once, with the first price and the one that is kept.

    ``usable`` are parsed quotes with code, day and time. Exact repeats count once.
    """
    distinct = usable.select("code", "day", "timestamp", "quote_id", "price_usd").distinct()
    # Greatest time, id, price with a null price last; least time, id, price with a null price last.
    kept = F.max(F.struct("timestamp", "quote_id", "price_usd"))
    first = F.min(F.struct("timestamp", "quote_id", F.col("price_usd").isNull(), "price_usd"))
    return (
        distinct.groupBy("code", "day")
        .agg(F.count(F.lit(1)).alias("quotes"), first.alias("_first"), kept.alias("_kept"))
        .where(F.col("quotes") >= 2)
        .select(
            "code", "day", "quotes",
            F.col("_first.price_usd").alias("first_price"),
            F.col("_kept.price_usd").alias("kept_price"),
        )
    )


def price_jump_alerts(kept: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Kept quotes whose price moved more than ``threshold`` from the previous positive price."""
    positive = kept.where(F.col("price_usd") > 0)
    by_day = Window.partitionBy("code").orderBy("day")
    with_prev = positive.select(
        "code",
        "day",
        F.lag("day").over(by_day).alias("prev_day"),
        F.lag("price_usd").over(by_day).alias("prev_price"),
        "price_usd",
    )
    change = F.col("price_usd") / F.col("prev_price") - 1
    return with_prev.where(F.col("prev_day").isNotNull()).withColumn("change", change).where(
        F.abs(F.col("change")) > threshold
    )


def category_price_index(returns: DataFrame, flat: DataFrame) -> DataFrame:
    """Daily price index per product category, chained from the geometric mean of its products' changes.

    ``returns`` are the rows of :func:`daily_price_returns`; only positive prices count. A product belongs to
    every category that the catalog gives its code, once each. The first day's index is 100 times its change.
    """
    changes = returns.where((F.col("price_usd") > 0) & (F.col("prev_price") > 0)).select(
        "code", "date", F.ln(F.col("price_usd") / F.col("prev_price")).alias("_change")
    )
    members = flat.where(F.col("code").isNotNull()).select("code", "product_category_name").distinct()
    days = changes.join(members, "code").groupBy("product_category_name", "date").agg(
        F.count(F.lit(1)).alias("products"), F.avg("_change").alias("_change")
    )
    to_date = Window.partitionBy("product_category_name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "product_category_name", "date", "products", F.exp("_change").alias("price_ratio"),
        (100 * F.exp(F.sum("_change").over(to_date))).alias("index_value"),
    )


# ---- DuckDB statements of what each market report returns, over the raw tables ---------------

MONTHLY_PRICE_STATS_SQL = with_tables("""
SELECT code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS days_priced,
       min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd) AS avg_price,
       arg_max(price_usd, date) AS last_price
FROM daily_prices WHERE price_usd IS NOT NULL GROUP BY ALL""")

_RETURNS = """(
  SELECT a.code, a.date, a.price_usd, b.price_usd AS prev_price, a.price_usd / b.price_usd - 1 AS ret
  FROM daily_prices a JOIN daily_prices b ON a.code = b.code AND b.date = a.date - 1
  WHERE a.price_usd IS NOT NULL AND a.price_usd <> 0 AND b.price_usd IS NOT NULL AND b.price_usd <> 0
)"""

DAILY_PRICE_RETURNS_SQL = with_tables(f"SELECT * FROM {_RETURNS}")

MONTHLY_PRICE_VOLATILITY_SQL = with_tables(f"""
SELECT code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n,
       stddev_samp(ln(price_usd / prev_price)) AS volatility
FROM {_RETURNS} WHERE price_usd > 0 AND prev_price > 0 GROUP BY ALL HAVING count(*) >= 2""")

STALE_PRICES_SQL = with_tables("""
SELECT code, max(day) AS last_quote_day, arg_max(price_usd, day) AS last_price,
       CAST(DATE '2024-12-31' - max(day) AS INTEGER) AS age_days
FROM kept_quotes WHERE price_usd IS NOT NULL AND day <= DATE '2024-12-31'
GROUP BY code HAVING DATE '2024-12-31' - max(day) > 30""")

QUOTE_COVERAGE_SQL = with_tables("""
SELECT code, min(day) AS first_day, max(day) AS last_day, count(*) AS quote_days,
       count(*) FILTER (WHERE price_usd IS NULL) AS null_price_days,
       CASE WHEN count(*) > 1 THEN (max(day) - min(day)) / (count(*) - 1) END AS mean_gap_days
FROM kept_quotes GROUP BY code""")

PRICE_CORRECTIONS_SQL = with_tables("""
SELECT code, day, count(*) AS quotes,
       arg_min_null(price_usd, (timestamp, quote_id, price_usd IS NULL, price_usd)) AS first_price,
       arg_max_null(price_usd, (timestamp, quote_id, price_usd IS NOT NULL, price_usd)) AS kept_price
FROM (SELECT DISTINCT code, CAST(quote_time AS DATE) AS day, timestamp, quote_id, price_usd FROM usable_quotes)
GROUP BY code, day HAVING count(*) >= 2""")

PRICE_JUMP_ALERTS_SQL = with_tables("""
SELECT * FROM (
  SELECT code, day, lag(day) OVER w AS prev_day, lag(price_usd) OVER w AS prev_price, price_usd,
         price_usd / lag(price_usd) OVER w - 1 AS change
  FROM kept_quotes WHERE price_usd > 0 WINDOW w AS (PARTITION BY code ORDER BY day)
) WHERE prev_day IS NOT NULL AND abs(change) > 0.5""")

CATEGORY_PRICE_INDEX_SQL = with_tables("""
SELECT product_category_name, date, products, price_ratio,
       100 * product(price_ratio) OVER (PARTITION BY product_category_name ORDER BY date) AS index_value
FROM (SELECT product_category_name, date, count(*) AS products, exp(avg(ln(price_usd / prev_price))) AS price_ratio
      FROM (SELECT p.code, p.date, p.price_usd, q.price_usd AS prev_price
            FROM daily_prices p JOIN daily_prices q ON p.code = q.code AND q.date = p.date - 1
            WHERE p.price_usd > 0 AND q.price_usd > 0)
      JOIN (SELECT DISTINCT code, product_category_name FROM flat_skus) USING (code)
      GROUP BY product_category_name, date)""")
