"""How much value the stock on hand could lose if past price moves came again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.operators.catalog import UNIFY_CATALOG_SQL
from cellarbook.operators.inventory import CLOSING_STOCK_VALUE_SQL
from cellarbook.tables_sql import with_tables

HORIZON_DAYS = 28
#: One scenario in this many is worse than the value at risk.
TAIL = 20


def price_moves(daily: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Relative change of each product's price over ``horizon_days``, on days that have both prices."""
    prices = daily.where("price_usd > 0").select("code", "date", "price_usd")
    earlier = prices.select("code", F.date_add("date", horizon_days).alias("date"), F.col("price_usd").alias("before"))
    return prices.join(earlier, ["code", "date"]).select("code", "date", (F.col("price_usd") / F.col("before") - 1).alias("move"))


def stock_value_at_risk(positions: DataFrame, daily: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Value at risk and expected shortfall of stock, per product category and for all of it.

    ``positions`` (code, product_category_name, value) are read twice, so store them first; only positive
    values count. Every date on which some position has a price move is a scenario for all rows. A
    position without a move on it loses nothing. Of the k largest losses, k being one in TAIL scenarios
    plus one, ``value_at_risk`` is the least and ``expected_shortfall`` the mean. No scenarios, no rows.
    """
    scopes = F.explode(F.array(
        F.struct(F.lit("category").alias("scope"), "product_category_name"),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("product_category_name")),
    )).alias("of")
    held = positions.where("value > 0").select("code", "value", scopes).select("code", "value", "of.*")
    own = ["scope", "product_category_name"]
    losses = held.join(price_moves(daily, horizon_days), "code").groupBy(*own, "date").agg((-F.sum(F.col("value") * F.col("move"))).alias("loss"))
    scenarios = losses.where("scope = 'all'").agg(F.count(F.lit(1)).alias("scenarios"))
    tail = F.floor(F.col("scenarios") / TAIL) + 1
    # Scenarios in which a category has no move are losses of 0, between the gains and the other losses.
    scope = Window.partitionBy(*own)
    place = F.row_number().over(scope.orderBy(F.desc("loss"))) + F.when(F.col("loss") < 0, F.col("scenarios") - F.count(F.lit(1)).over(scope)).otherwise(0)
    worst = losses.withColumn("scenarios", scenarios.scalar()).withColumn("place", place).where(F.col("place") <= tail)
    worst = worst.groupBy(*own).agg(F.sum("loss").alias("lost"), F.min("loss").alias("least"), F.count(F.lit(1)).alias("taken"))
    totals = held.groupBy(*own).agg(F.sum("value").alias("stock_value")).withColumn("scenarios", scenarios.scalar())
    worst = worst.select(F.col("scope").alias("worst_scope"), F.col("product_category_name").alias("worst_name"), "lost", "least", "taken")
    same = (F.col("scope") == F.col("worst_scope")) & F.col("product_category_name").eqNullSafe(F.col("worst_name"))
    least = F.when(F.col("taken") == tail, F.col("least")).otherwise(F.least("least", F.lit(0.0)))
    return totals.where("scenarios > 0").join(worst, same, "left").select(
        *own, "stock_value", "scenarios", F.coalesce(least, F.lit(0.0)).alias("value_at_risk"),
        F.coalesce(F.col("lost") / tail, F.lit(0.0)).alias("expected_shortfall"),
    )


STOCK_VALUE_AT_RISK_SQL = with_tables("""
SELECT scope, product_category_name, any_value(stock_value) AS stock_value, any_value(n) AS scenarios,
       min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM (SELECT *, row_number() OVER (PARTITION BY scope, product_category_name ORDER BY loss DESC) AS place FROM (
  SELECT s.scope, s.product_category_name, s.stock_value, d.date, d.n, -coalesce(sum(h.value * m.move), 0) AS loss
  FROM (SELECT scope, product_category_name, sum(value) AS stock_value FROM held GROUP BY ALL) s
  CROSS JOIN (SELECT date, count(*) OVER () AS n FROM (SELECT DISTINCT date FROM moves SEMI JOIN held USING (code))) d
  JOIN held h ON h.scope = s.scope AND h.product_category_name IS NOT DISTINCT FROM s.product_category_name
  LEFT JOIN moves m ON m.code = h.code AND m.date = d.date
  GROUP BY ALL))
WHERE place <= n // 20 + 1 GROUP BY scope, product_category_name""", f"""
moves AS MATERIALIZED (
  SELECT p.code, p.date, p.price_usd / q.price_usd - 1 AS move
  FROM daily_prices p JOIN daily_prices q ON p.code = q.code AND q.date = p.date - 28
  WHERE p.price_usd > 0 AND q.price_usd > 0),
positions AS MATERIALIZED (
  SELECT v.code, v.value, u.product_category_name
  FROM ({CLOSING_STOCK_VALUE_SQL}) v LEFT JOIN ({UNIFY_CATALOG_SQL}) u ON v.code = u.code WHERE v.value > 0),
held AS (
  SELECT code, value, 'category' AS scope, product_category_name FROM positions
  UNION ALL SELECT code, value, 'all', NULL FROM positions)""")
