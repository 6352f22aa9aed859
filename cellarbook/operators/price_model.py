"""Estimated market prices for product days that no quote covers.

A product that was ever quoted keeps its last price before the day, or its first one if the day is
earlier: prices move far less over a quarter than they differ between products. A product that was never
quoted gets the median price of its category. Finer attributes (brand, region, varietal) were tried and
made the estimates of hidden products worse, as few products share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.facts import prices_as_of

#: Medians are exact to one part in this many rows.
MEDIAN_ACCURACY = 10_000


def estimate_missing_prices(unpriced: DataFrame, daily: DataFrame, unified: DataFrame) -> DataFrame:
    """A positive price for every distinct (code, date) of ``unpriced`` that has a date.

    ``daily`` are daily prices, of which only positive and finite ones count, and ``unified`` is the catalog
    with one row per code. The estimate is null only if there is no such price at all.
    """
    asked = unpriced.where(F.col("date").isNotNull()).select("code", "date").distinct()
    prices = daily.where((F.col("price_usd") > 0) & (F.col("price_usd") < float("inf")))
    earlier = prices_as_of(asked, prices.select("code", F.col("date").alias("day"), "price_usd")).select("code", "date", "price_usd")
    first = prices.groupBy("code").agg(F.min_by("price_usd", "date").alias("_first"))
    median = F.percentile_approx("price_usd", F.lit(0.5), F.lit(MEDIAN_ACCURACY))
    category = unified.select("code", F.col("product_category_name").alias("_category"))
    by_category = prices.join(category.where(F.col("_category").isNotNull()), "code").groupBy("_category").agg(median.alias("_typical"))
    # One row, which stands beside every asked day.
    overall = F.broadcast(prices.agg(median.alias("_overall")))
    known = asked.join(earlier, ["code", "date"], "left").join(first, "code", "left").join(category, "code", "left")
    return known.join(by_category, "_category", "left").join(overall).select(
        "code", "date", F.coalesce("price_usd", "_first", "_typical", "_overall").alias("estimated_price")
    )
