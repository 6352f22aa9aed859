"""What moved each category's traded value from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.money import gross_amount, to_double
from cellarbook.tables_sql import with_tables


def traded_value_drivers(fact: DataFrame) -> DataFrame:
    """Per category and quarter: its traded value, the one before, and four effects that make up the change.

    Buys and sells count alike. New and lost products carry their whole value; for products traded in both
    quarters the change splits into the change in average price, at today's units, and the change in units, at
    the previous average price. Trades are summed by product and quarter first, and each such sum stands once
    as this quarter and once as the quarter before the next, so the two meet without a join.
    """
    quarter = F.year("date") * 4 + F.quarter("date") - 1
    group = ["product_category_name", "code"]
    sums = fact.where(F.col("units") > 0).groupBy(*group, quarter.alias("q")).agg(
        F.sum("units").alias("units"), F.sum(gross_amount(F.col("units"), F.col("price_usd"))).alias("value")
    )
    latest = sums.withColumn("_last", F.max("q").over(Window.partitionBy(*group)))
    # The latest quarter of any category ends the report.
    end = F.broadcast(latest.agg(F.max("_last").alias("_end")))
    sides = latest.select(*group, F.explode(F.array(F.struct("q", F.lit(True).alias("now")), F.struct((F.col("q") + 1).alias("q"), F.lit(False).alias("now")))).alias("s"), "units", "value")
    pick = lambda column, now: F.sum(F.when(F.col("s.now") == now, F.col(column)))
    both = sides.groupBy(*group, F.col("s.q").alias("q")).agg(
        pick("units", True).alias("u1"), pick("value", True).alias("v1"), pick("units", False).alias("u0"), pick("value", False).alias("v0")
    ).join(end).where(F.col("q") <= F.col("_end"))
    value, before = (F.coalesce(to_double(F.col(c)), F.lit(0.0)) for c in ("v1", "v0"))
    traded_twice = F.col("u1").isNotNull() & F.col("u0").isNotNull()
    # At the previous average price, today's units would have been worth this.
    at_old_price = F.when(traded_twice, before / F.col("u0") * F.col("u1"))
    total = lambda part: F.coalesce(F.sum(part), F.lit(0.0))
    return both.groupBy("product_category_name", "q").agg(
        total(value).alias("value"), total(before).alias("previous_value"),
        total(F.when(F.col("u0").isNull(), value)).alias("new_products"), total(F.when(F.col("u1").isNull(), -before)).alias("lost_products"),
        total(value - at_old_price).alias("price_effect"), total(at_old_price - before).alias("volume_effect"),
    ).select(
        "product_category_name", F.expr("int(q div 4)").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter"),
        "value", "previous_value", "new_products", "lost_products", "price_effect", "volume_effect",
    )


# DuckDB statement of the drivers, over the raw tables.
TRADED_VALUE_DRIVERS_SQL = with_tables("""
SELECT product_category_name, CAST(q // 4 AS INTEGER) AS year, CAST(q % 4 + 1 AS INTEGER) AS quarter,
       sum(coalesce(v1, 0)) AS value, sum(coalesce(v0, 0)) AS previous_value,
       coalesce(sum(v1) FILTER (WHERE u0 IS NULL), 0) AS new_products, coalesce(-sum(v0) FILTER (WHERE u1 IS NULL), 0) AS lost_products,
       coalesce(sum((v1 / u1 - v0 / u0) * u1), 0) AS price_effect, coalesce(sum((u1 - u0) * v0 / u0), 0) AS volume_effect
FROM (SELECT coalesce(a.c, b.c) AS c, coalesce(a.q, b.q + 1) AS q, a.u AS u1, a.v AS v1, b.u AS u0, b.v AS v0, coalesce(a.g, b.g).n AS product_category_name
      FROM sums a FULL JOIN sums b ON a.c = b.c AND a.g = b.g AND a.q = b.q + 1)
WHERE q <= (SELECT max(q) FROM sums) GROUP BY product_category_name, q""", extra="""
sums AS (
  SELECT code AS c, struct_pack(n := product_category_name, missing := product_category_name IS NULL) AS g, year(date) * 4 + quarter(date) - 1 AS q,
         sum(units) AS u, sum(units * price_usd) AS v
  FROM trade_fact WHERE units > 0 GROUP BY ALL)""")
