"""Reports over the trade fact table: volume leaders, brand cash flow and trading breakdowns.

Every report aggregates first (partial, map-side) and ranks afterwards, so windows only ever see
aggregated groups whose size is bounded by the catalog, never raw trades of a hot product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.calendar import iso_week, iso_week_window, iso_year
from cellarbook.functions.money import gross_amount, is_sale, signed_amount, to_double
from cellarbook.operators.ordering import running_total
from cellarbook.tables_sql import with_tables


def with_calendar(fact: DataFrame) -> DataFrame:
    """Add the trade's calendar year, quarter and month (from date, never the catalog year)."""
    return fact.withColumns(
        {"year": F.year("date"), "quarter": F.quarter("date"), "month": F.month("date")}
    )


def volume_by(fact: DataFrame, group: Sequence[str]) -> DataFrame:
    """Sum of units per group, buys and sells both adding; all-null units give null.

    ``year`` in ``group`` is the trade's calendar year, which replaces the catalog attribute.
    """
    return with_calendar(fact).groupBy(*group).agg(F.sum("units").alias("volume"))


def keep_leaders(volumes: DataFrame, partition: Sequence[str], order: str = "volume") -> DataFrame:
    """Rows with the highest ``order`` value of each partition, ties kept, nulls ranked last.

    A partition whose values are all null keeps every row. The rank filter sits right on the
    rank, so Spark can plan it as a group limit.
    """
    ranking = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return volumes.withColumn("_rank", F.rank().over(ranking)).where(F.col("_rank") == 1).drop("_rank")


def volume_leaders(fact: DataFrame, partition: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Volume per ``group``, keeping the leaders within each ``partition``."""
    return keep_leaders(volume_by(fact, group), partition).select(*group, "volume")


def volume_leaders_quarterly(fact: DataFrame) -> DataFrame:
    """For each product and calendar quarter, the region(s) with the highest traded units."""
    return volume_leaders(
        fact, ["code", "year", "quarter"], ["code", "region_name", "year", "quarter"]
    )


def volume_leaders_yearly(fact: DataFrame) -> DataFrame:
    """For each product and calendar year, the region(s) with the highest traded units."""
    return volume_leaders(fact, ["code", "year"], ["code", "region_name", "year"])


def volume_leaders_by_region(fact: DataFrame) -> DataFrame:
    """For each region and calendar year, the product(s) with the highest traded units."""
    return volume_leaders(fact, ["region_name", "year"], ["code", "region_name", "year"])


def cash_flow(fact: DataFrame) -> Column:
    """Exact sum of signed trade amounts, as a double; null when no amount is non-null."""
    return to_double(F.sum(signed_amount(F.col("transaction_type"), F.col("units"), F.col("price_usd"))))


def brand_cash_flow(fact: DataFrame) -> DataFrame:
    """Net cash flow at market price per brand over all trades; a null brand is one group."""
    return fact.groupBy("brand_name").agg(cash_flow(fact).alias("total_profit"))


def top_k(totals: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k rows with the highest ``value``, nulls last, ties by ``key`` ascending with null last."""
    return totals.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_brands(fact: DataFrame, iso_year_: int = 2024, weeks: int = 21, k: int = 2) -> DataFrame:
    """The k brands with the highest net cash flow in ISO weeks 1 to ``weeks`` of ``iso_year_``.

    The week window becomes a plain date range, so the filter reaches the scan of a stored fact
    table and prunes date partitions when there are any.
    """
    first, last = iso_week_window(iso_year_, weeks)
    window = fact.where(F.col("date").between(F.lit(first), F.lit(last)))
    return top_k(brand_cash_flow(window), "total_profit", "brand_name", k)


def brand_cash_flow_weekly(fact: DataFrame) -> DataFrame:
    """Net cash flow and trade count per brand and ISO week (ISO year and week of the date)."""
    weekly = fact.withColumns({"iso_year": iso_year(F.col("date")), "iso_week": iso_week(F.col("date"))})
    return weekly.groupBy("brand_name", "iso_year", "iso_week").agg(
        cash_flow(weekly).alias("total_profit"), F.count(F.lit(1)).alias("trades")
    )


def cumulative_brand_cash_flow(fact: DataFrame) -> DataFrame:
    """Running net cash flow per brand by day, from its first trade onward.

    The running sum runs over daily totals, so a brand's window holds one row per trading day.
    """
    daily = fact.groupBy("brand_name", "date").agg(
        F.coalesce(F.sum(signed_amount(F.col("transaction_type"), F.col("units"), F.col("price_usd"))),
                   F.lit(0).cast("decimal(38,6)")).alias("_day")
    )
    running = Window.partitionBy("brand_name").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "brand_name",
        "date",
        to_double(F.col("_day")).alias("day_profit"),
        to_double(F.sum("_day").over(running)).alias("running_profit"),
    )


def _side_units(sale: bool) -> Column:
    chosen = is_sale(F.col("transaction_type")) if sale else ~is_sale(F.col("transaction_type"))
    return F.coalesce(F.sum(F.when(chosen, F.col("units"))), F.lit(0).cast("bigint"))


def volume_by_country_month(fact: DataFrame) -> DataFrame:
    """Units bought and sold and trade count per country and calendar month."""
    return with_calendar(fact).groupBy("country_name", "year", "month").agg(
        _side_units(False).alias("bought_units"),
        _side_units(True).alias("sold_units"),
        F.count(F.lit(1)).alias("trades"),
    )


def volume_by_category_quarter(fact: DataFrame) -> DataFrame:
    """Traded units and gross value (any side) per product category and calendar quarter."""
    return with_calendar(fact).groupBy("product_category_name", "year", "quarter").agg(
        F.sum("units").alias("volume"),
        to_double(F.sum(gross_amount(F.col("units"), F.col("price_usd")))).alias("gross_value"),
    )


def daily_trade_volume(fact: DataFrame) -> DataFrame:
    """Per product and day: trade count, units bought and sold, and the day's price."""
    return fact.groupBy("code", "date").agg(
        F.count(F.lit(1)).alias("trades"),
        _side_units(False).alias("bought_units"),
        _side_units(True).alias("sold_units"),
        F.max("price_usd").alias("price_usd"),
    )


def trade_value_by_region_year(fact: DataFrame) -> DataFrame:
    """Gross purchase and sale value at market price per region and calendar year."""
    amount = gross_amount(F.col("units"), F.col("price_usd"))
    sale = is_sale(F.col("transaction_type"))
    zero = F.lit(0).cast("decimal(38,6)")
    return (
        with_calendar(fact.where(F.col("units").isNotNull()))
        .groupBy("region_name", "year")
        .agg(
            to_double(F.coalesce(F.sum(F.when(~sale, amount)), zero)).alias("purchase_value"),
            to_double(F.coalesce(F.sum(F.when(sale, amount)), zero)).alias("sales_value"),
        )
    )


def vwap_by_product_quarter(fact: DataFrame) -> DataFrame:
    """Volume-weighted average price per product and calendar quarter; null when volume is 0."""
    totals = (
        with_calendar(fact.where(F.col("units").isNotNull()))
        .groupBy("code", "year", "quarter")
        .agg(
            F.sum("units").alias("volume"),
            F.sum(gross_amount(F.col("units"), F.col("price_usd"))).alias("_value"),
        )
    )
    return totals.select(
        "code", "year", "quarter", "volume",
        F.when(F.col("volume") != 0, to_double(F.col("_value")) / F.col("volume")).alias("vwap"),
    )


def brand_market_share_quarterly(fact: DataFrame) -> DataFrame:
    """Each brand's share of traded units within its category per calendar quarter."""
    volumes = (
        with_calendar(fact.where(F.col("units").isNotNull()))
        .groupBy("product_category_name", "brand_name", "year", "quarter")
        .agg(F.sum("units").alias("volume"))
    )
    category = Window.partitionBy("product_category_name", "year", "quarter")
    total = F.sum("volume").over(category)
    return volumes.withColumn("share", F.when(total != 0, F.col("volume") / total))


def top_products_per_region(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most traded units per region and calendar year, ties by code."""
    volumes = (
        with_calendar(fact).groupBy("region_name", "year", "code")
        .agg(F.sum("units").alias("volume"))
        .where(F.col("volume").isNotNull())
    )
    ranking = Window.partitionBy("region_name", "year").orderBy(F.col("volume").desc(), F.col("code").asc_nulls_last())
    ranked = volumes.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= k).select("region_name", "year", "rank", "code", "volume")


def product_volume_share(fact: DataFrame) -> DataFrame:
    """Each product's share of all traded units and the cumulative share down the ranking.

    Products are ranked by volume descending, then code. The cumulative sum runs as a distributed
    prefix sum over one row per product rather than as a single-task window.
    """
    volumes = fact.groupBy("code").agg(F.sum("units").alias("volume")).where(F.col("volume").isNotNull())
    ranked = running_total(volumes, [F.col("volume").desc(), F.col("code").asc_nulls_last()], "volume")
    total = F.col("grand_total")
    return ranked.select(
        "code",
        "volume",
        F.when(total != 0, F.col("volume") / total).alias("share"),
        F.when(total != 0, F.col("running") / total).alias("cumulative_share"),
    )


def rolling_volume_28_days(daily_volume: DataFrame, days: int = 28) -> DataFrame:
    """Trailing units and trading days per product over the last ``days`` days, on each trading day.

    Each product's window holds one row per trading day, so its size is bounded by the calendar.
    """
    day_units = F.col("bought_units") + F.col("sold_units")
    trailing = Window.partitionBy("code").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    base = daily_volume.select("code", "date", day_units.alias("day_units"))
    return base.select(
        "code",
        "date",
        "day_units",
        F.sum("day_units").over(trailing).alias("units_28d"),
        F.count(F.lit(1)).over(trailing).alias("days_traded_28d"),
    )



# ---- DuckDB statements of what each report returns, over the raw tables ----------------------

_AMOUNT = "CAST(units AS DECIMAL(10,0)) * CAST(price_usd AS DECIMAL(18,6))"
_SIGNED = f"CASE WHEN transaction_type = 'sell' THEN {_AMOUNT} ELSE -({_AMOUNT}) END"
_FACT_CAL = """(SELECT *, CAST(year(date) AS INTEGER) AS t_year, CAST(quarter(date) AS INTEGER) AS t_quarter,
                CAST(month(date) AS INTEGER) AS t_month FROM trade_fact)"""


def _leaders_sql(group: str, partition: str) -> str:
    calendar = "t_year AS year, t_quarter AS quarter" if "quarter" in group else "t_year AS year"
    return with_tables(f"""
SELECT {group}, volume FROM (
  SELECT *, rank() OVER (PARTITION BY {partition} ORDER BY volume DESC NULLS LAST) AS rk
  FROM (
    SELECT {group}, CAST(sum(units) AS BIGINT) AS volume
    FROM (SELECT code, region_name, {calendar}, units FROM {_FACT_CAL})
    GROUP BY {group}
  )
) WHERE rk = 1""")


VOLUME_LEADERS_QUARTERLY_SQL = _leaders_sql("code, region_name, year, quarter", "code, year, quarter")
VOLUME_LEADERS_YEARLY_SQL = _leaders_sql("code, region_name, year", "code, year")
VOLUME_LEADERS_BY_REGION_SQL = _leaders_sql("code, region_name, year", "region_name, year")

BRAND_CASH_FLOW_SQL = with_tables(f"""
SELECT brand_name, CAST(sum({_SIGNED}) AS DOUBLE) AS total_profit FROM trade_fact GROUP BY brand_name""")

TOP_BRANDS_FIRST_21_WEEKS_SQL = with_tables(f"""
SELECT brand_name, CAST(sum({_SIGNED}) AS DOUBLE) AS total_profit FROM trade_fact
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-05-26'
GROUP BY brand_name ORDER BY total_profit DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 2""")

BRAND_CASH_FLOW_WEEKLY_SQL = with_tables(f"""
SELECT brand_name, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(sum({_SIGNED}) AS DOUBLE) AS total_profit, count(*) AS trades
FROM trade_fact GROUP BY ALL""")

CUMULATIVE_BRAND_CASH_FLOW_SQL = with_tables(f"""
SELECT brand_name, date, CAST(day_profit AS DOUBLE) AS day_profit,
       CAST(sum(day_profit) OVER (PARTITION BY brand_name ORDER BY date) AS DOUBLE) AS running_profit
FROM (SELECT brand_name, date, coalesce(sum({_SIGNED}), 0) AS day_profit FROM trade_fact GROUP BY ALL)""")

VOLUME_BY_COUNTRY_MONTH_SQL = with_tables(f"""
SELECT country_name, t_year AS year, t_month AS month,
       CAST(coalesce(sum(units) FILTER (WHERE transaction_type IS DISTINCT FROM 'sell'), 0) AS BIGINT) AS bought_units,
       CAST(coalesce(sum(units) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold_units,
       count(*) AS trades
FROM {_FACT_CAL} GROUP BY country_name, t_year, t_month""")

VOLUME_BY_CATEGORY_QUARTER_SQL = with_tables(f"""
SELECT product_category_name, t_year AS year, t_quarter AS quarter, CAST(sum(units) AS BIGINT) AS volume,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS gross_value
FROM {_FACT_CAL} GROUP BY product_category_name, t_year, t_quarter""")

DAILY_TRADE_VOLUME_SQL = with_tables("""
SELECT code, date, count(*) AS trades,
       CAST(coalesce(sum(units) FILTER (WHERE transaction_type IS DISTINCT FROM 'sell'), 0) AS BIGINT) AS bought_units,
       CAST(coalesce(sum(units) FILTER (WHERE transaction_type = 'sell'), 0) AS BIGINT) AS sold_units,
       max(price_usd) AS price_usd
FROM trade_fact GROUP BY code, date""")

TRADE_VALUE_BY_REGION_YEAR_SQL = with_tables(f"""
SELECT region_name, t_year AS year,
       CAST(coalesce(sum({_AMOUNT}) FILTER (WHERE transaction_type IS DISTINCT FROM 'sell'), 0) AS DOUBLE) AS purchase_value,
       CAST(coalesce(sum({_AMOUNT}) FILTER (WHERE transaction_type = 'sell'), 0) AS DOUBLE) AS sales_value
FROM {_FACT_CAL} WHERE units IS NOT NULL GROUP BY region_name, t_year""")

VWAP_BY_PRODUCT_QUARTER_SQL = with_tables(f"""
SELECT code, t_year AS year, t_quarter AS quarter, CAST(sum(units) AS BIGINT) AS volume,
       CASE WHEN sum(units) <> 0 THEN CAST(sum({_AMOUNT}) AS DOUBLE) / sum(units) END AS vwap
FROM {_FACT_CAL} WHERE units IS NOT NULL GROUP BY code, t_year, t_quarter""")

BRAND_MARKET_SHARE_QUARTERLY_SQL = with_tables(f"""
SELECT product_category_name, brand_name, year, quarter, volume,
       CASE WHEN sum(volume) OVER w <> 0 THEN volume / sum(volume) OVER w END AS share
FROM (SELECT product_category_name, brand_name, t_year AS year, t_quarter AS quarter,
             CAST(sum(units) AS BIGINT) AS volume
      FROM {_FACT_CAL} WHERE units IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY product_category_name, year, quarter)""")

TOP_PRODUCTS_PER_REGION_SQL = with_tables(f"""
SELECT region_name, year, rank, code, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region_name, year ORDER BY volume DESC, code ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT region_name, t_year AS year, code, CAST(sum(units) AS BIGINT) AS volume
        FROM {_FACT_CAL} GROUP BY ALL HAVING sum(units) IS NOT NULL)
) WHERE rank <= 5""")

PRODUCT_VOLUME_SHARE_SQL = with_tables("""
SELECT code, volume, CASE WHEN total <> 0 THEN volume / total END AS share,
       CASE WHEN total <> 0 THEN sum(volume) OVER (ORDER BY volume DESC, code ASC NULLS LAST
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total END
         AS cumulative_share
FROM (SELECT code, CAST(sum(units) AS BIGINT) AS volume, sum(sum(units)) OVER () AS total
      FROM trade_fact GROUP BY code HAVING sum(units) IS NOT NULL)""")

ROLLING_VOLUME_28_DAYS_SQL = with_tables("""
SELECT a.code, a.date, a.day_units, CAST(sum(b.day_units) AS BIGINT) AS units_28d, count(*) AS days_traded_28d
FROM (SELECT code, date, CAST(coalesce(sum(units), 0) AS BIGINT) AS day_units FROM trade_fact GROUP BY ALL) a
JOIN (SELECT code, date, CAST(coalesce(sum(units), 0) AS BIGINT) AS day_units FROM trade_fact GROUP BY ALL) b
  ON a.code = b.code AND b.date BETWEEN a.date - 27 AND a.date
GROUP BY a.code, a.date, a.day_units""")
